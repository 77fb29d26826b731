"""Predict departments (the top level of the category tree) from product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.operators.joins import skew_join
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.sources.files import Snapshot
from storeferry.views.products import get_product_categories

_SMOOTHING = 0.3
# Sum weights as decimals so that summation order cannot affect tie-breaking.
_WEIGHT_TYPE = "decimal(18,9)"


def classify_departments(
    spark: SparkSession, source: SourceLike, hold_out_every: int = 5
) -> DataFrame:
    """Return each product's predicted department and the ``label`` derived from its category.

    One in ``hold_out_every`` labelled products is flagged as ``held_out`` and excluded from
    training so that accuracy can be measured.
    """
    source = open_source(spark, source)
    labels = get_product_categories(source.where("ccs", "kod IS NOT NULL")).selectExpr(
        "cik_id", "left(category_kod, 2) AS label"
    )
    tokenized = source.table("cik").select(
        F.col("id").alias("cik_id"), _distinct_words("nev").alias("words")
    )
    is_held_out = F.isnotnull("label") & (F.col("cik_id") % hold_out_every == 0)
    examples = tokenized.join(labels, "cik_id", "left").withColumn(
        "held_out", is_held_out
    )
    examples = Snapshot(examples, "examples").rows
    train_df = examples.where("label IS NOT NULL AND NOT held_out")
    predictions = naive_bayes(train_df, examples, "cik_id")
    return examples.join(predictions, "cik_id").select(
        "cik_id", "label", "held_out", "predicted"
    )


def naive_bayes(train_df: DataFrame, input_df: DataFrame, key: str) -> DataFrame:
    """Train naive Bayes on ``words`` and ``label``, and return a ``predicted`` label per input key.

    Word counts stay in a DataFrame and are joined to the input, so the vocabulary can be any
    size. Words never seen with a label incur a constant per-label penalty, so only observed
    word-label pairs need to be stored.
    """
    word = F.explode("words").alias("word")
    word_counts = train_df.select("label", word).groupBy("word", "label").count()
    log_lift = F.log1p(F.col("count") / _SMOOTHING).cast(_WEIGHT_TYPE)
    vocabulary = word_counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("label", log_lift))).alias("lifts")
    )
    # Safe to collect: one row per department, bounded by the number of two-character codes.
    class_stats = (
        train_df.groupBy("label")
        .agg(F.count("*"), F.sum(F.size("words")))
        .sort("label")
        .collect()
    )
    if not class_stats:
        return input_df.select(key, F.lit(None).cast("string").alias("predicted"))

    vocab_size = max(vocabulary.count(), 1)
    word_weights = (
        skew_join(
            input_df.withColumn("word", F.explode_outer("words")),
            vocabulary,
            "word",
            "left",
        )
        .groupBy(key)
        .agg(F.collect_list("lifts").alias("lifts"))
    )
    labels, class_counts, token_counts = (
        F.lit(list(column)) for column in zip(*class_stats)
    )

    def score(label: Column, index: Column) -> Column:
        unseen_log_prob = F.log(
            _SMOOTHING / (token_counts[index] + _SMOOTHING * vocab_size)
        )
        total_log_lift = F.aggregate(
            "lifts",
            F.lit(0).cast(_WEIGHT_TYPE),
            lambda acc, lifts: (acc + F.zeroifnull(lifts[label])).cast(_WEIGHT_TYPE),
        )
        log_score = (
            F.log(class_counts[index])
            + F.size("lifts") * unseen_log_prob
            + total_log_lift
        )
        return F.struct(log_score.alias("fit"), label.alias("label"))

    return word_weights.select(
        key, F.array_max(F.transform(labels, score))["label"].alias("predicted")
    )


def _distinct_words(column: str) -> Column:
    text = F.lower(F.coalesce(column, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
