"""Build a cleaned, domain-mixed and tokenized training corpus from raw documents.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the document schema. Extra columns pass through unchanged, except that the last stage
overwrites any named ``token_ids`` or ``n_tokens``. No stage truncates long texts, and empty input
produces empty output.
"""

import argparse
import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.boilerplate import drop_boilerplate
from metricloom.llm.byte_pairs import standard_tokenizer
from metricloom.llm.mixing import (
    TARGET_WEIGHTS,
    classify_by_language_and_quality,
    fit_mixture,
    resample_corpus,
)
from metricloom.llm.near_duplicates import drop_near_duplicates
from metricloom.llm.toxicity import drop_toxic, fit_from_labels
from metricloom.session import DEFAULT_SETTINGS
from metricloom.sources.scratch import materialize, working_tables


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on the labelled documents.

    Each row is classified independently on its full text, with null text treated as empty. Null
    labels are excluded from training. If there are no toxic examples, all documents are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, fit_from_labels(docs, labels))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat frequently within a source and recompute ``n_chars``.

    No documents are dropped, and duplicate rows count as separate pages. Null text stays null, and
    documents without a source keep all their lines. Long texts are processed in full.
    """
    stripped = drop_boilerplate(docs, site="source", with_counts=False)
    return stripped.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster.

    Documents with no words or a null id are always kept. When rows share an id, the one whose text
    sorts last is used. Long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def mix_domains(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] = TARGET_WEIGHTS,
) -> DataFrame:
    """Resample documents so that each domain's share of output tokens matches ``weights``.

    A domain is a language or the low-quality class. Domains without a weight keep their share. Rows
    with the same text and an equal or null id get the same number of copies. All tokens of a long
    text count; null or empty text adds no tokens but is sampled like any other. If there are no
    usable labels, every document is kept exactly once.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    corpus = classify_by_language_and_quality(docs, labels, standard_tokenizer(spark))
    return resample_corpus(corpus, fit_mixture(corpus, weights))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the full ``text`` and replace it with ``token_ids`` and ``n_tokens``.

    Null or empty text produces no token ids. Duplicate rows are kept and get identical token ids.
    """
    encoded = docs.withColumn("token_ids", standard_tokenizer(spark).encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("mixing", mix_domains),
    ("byte_pair_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] = TARGET_WEIGHTS,
) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output.

    Outputs are written under ``output_dir`` by stage name, or to scratch storage if it is not set.
    A stage's working tables are released as soon as its output is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stages = dict(STAGES) | {"mixing": partial(mix_domains, weights=weights)}
    for name, stage in stages.items():
        with working_tables():
            stage_df = stage(spark, docs, sf_dir)
            if output_dir:
                stage_df.write.parquet(f"{output_dir}/{name}")
                docs = spark.read.parquet(f"{output_dir}/{name}")
            else:
                docs = materialize(stage_df, lasting=True)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds documents and labels as Parquet"
    )
    parser.add_argument(
        "--output-dir", required=True, help="a new folder for each stage's table"
    )
    parser.add_argument(
        "--weights", type=json.loads, default=TARGET_WEIGHTS, help="JSON by domain"
    )
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        map=DEFAULT_SETTINGS
    )
    corpus = run(
        builder.getOrCreate(), options.data_dir, options.output_dir, options.weights
    )
    corpus.agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    ).show()
