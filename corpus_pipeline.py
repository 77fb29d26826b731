"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output and the input table directory, and
can run independently. A stage only drops rows or modifies ``text``, so other columns pass through
regardless of name, and empty input gives empty output. Null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeferry.llm.decontamination import drop_contaminated
from storeferry.llm.mixing import mix_sources
from storeferry.llm.pii import redact, train_tagger
from storeferry.llm.pii_examples import generate_synthetic_examples
from storeferry.llm.queries import (
    BENCHMARK_WINDOW,
    MIX,
    SIMHASH,
    read_table,
    train_toxicity_filter,
)
from storeferry.llm.simhash import drop_near_duplicates
from storeferry.llm.toxicity import drop_toxic
from storeferry.sources.files import Snapshot


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows at or above their language's toxicity threshold, scoring per row, not per id."""
    return drop_toxic(docs, *train_toxicity_filter(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first row by id in each SimHash cluster."""
    return drop_near_duplicates(docs, **SIMHASH)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Each row is checked independently."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return redact(docs, train_tagger(generate_synthetic_examples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch. Null is treated as a separate source."""
    return mix_sources(docs, **MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for name, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = Snapshot(stage(spark, docs, sf_dir), name)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
    return docs
