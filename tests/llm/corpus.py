"""Small test corpora and helpers. All texts are synthetic, including malformed and toxic ones."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan

LONG_TEXT = " ".join(f"word{n % 9973}" for n in range(120_000))
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t",
    "one",
    "one",
    "Ёж 🦔\0 <s> <|endoftext|>",
    "x" * 70_000,
    LONG_TEXT,
)

# Names that operators use for output or intermediate columns.
CLASHING_NAMES = """id row key tie position site lines lists page size count shard slot rate draw
    is_toxic n_tokens n_lines kept_lines fingerprint distance vector membership _salt _slice a.b"""


def make_random_text(
    rng: random.Random, n_words: int, prefix: str = "w", vocab_size: int = 5000
) -> str:
    """Generate space-separated random words such as 'w17'."""
    return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with a sequential ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal 'extra' column for each name that could collide with an operator's columns."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES.split(), F.lit("extra")))


def assert_extra_columns_preserved(result: DataFrame, replaced: str = "") -> None:
    """Assert that each extra column appears once and changes only if listed in ``replaced``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.drop("text").first()
    changed_cols = {name for name in CLASHING_NAMES.split() if row[name] != "extra"}
    assert changed_cols == set(replaced.split())


def assert_one_pass(result: DataFrame) -> None:
    """Assert that the physical plan has a single Python pass over the texts and no shuffle."""
    plan = get_physical_plan(result)
    assert plan.count("in_portions(") == 1 and "Exchange" not in plan, plan
