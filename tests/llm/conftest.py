"""Corpus fixtures: the smallest sample with edge-case rows added, and an empty dataset."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.fixtures import read_smallest_sample
from tests.llm.corpus import EDGE_CASE_TEXTS

# Synthetic rows with nulls, edge-case values and duplicates. Omitted columns are null.
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 1000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "labels": [
        {"doc_id": 1000, "toxic": 1, "quality": 1},
        {"doc_id": 1001},
        {"doc_id": -5},
    ],
    "embeddings": [
        {"vec_id": 1000 + 100 * n, "embedding": vector}
        for n, vector in enumerate(
            [None, [], [0.0] * 64, [None] * 64, [math.nan, math.inf] * 32]
        )
    ],
    "pages": [
        {"page_id": 1000 + n, "html": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
}


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        rows = read_smallest_sample(name).to_pylist()
        _write_parquet(data_dir, name, [*rows, *edge_case_rows, rows[0], {}])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in EDGE_CASE_ROWS:
        _write_parquet(data_dir, name, [])
    return str(data_dir)


def _write_parquet(data_dir: Path, name: str, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows, read_smallest_sample(name).schema)
    pq.write_table(table, data_dir / f"{name}.parquet")
