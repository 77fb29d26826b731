"""Loyalty card segmentation and product recommendations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.amounts import sum_or_zero
from storeferry.functions.codes import loyalty_card
from storeferry.operators.differences import explode_copies
from storeferry.operators.joins import skew_join
from storeferry.operators.pairs import find_frequent_pairs
from storeferry.operators.ranking import get_top_n_per_group, with_row_numbers
from storeferry.sources.backoffice import Source, SourceLike, open_source
from storeferry.sources.files import Snapshot
from storeferry.views.products import get_products_by_code
from storeferry.views.receipts import basket_items, current_lines

_CARDS_PER_TASK = 200_000
_MIN_TASKS = 8
_MIN_RULE_RECEIPTS = 5
# Sum scores as decimals so that summation order cannot change the ranking.
_SCORE_TYPE = "decimal(8,7)"


def loyalty_segments(
    spark: SparkSession, source: SourceLike, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster cards with k-means on log-transformed, standardized visits, line counts and spend.

    Segments are numbered in ascending order of shopping activity.
    """
    cards = (
        current_lines(open_source(spark, source))
        .where(loyalty_card().isNotNull())
        .groupBy("tvr_azon")
        .agg(
            F.count_distinct("datum").alias("visit_days"),
            F.count("*").alias("line_count"),
            sum_or_zero("bteny_ert").alias("gross"),
        )
    )
    cards = Snapshot(cards, "cards").rows
    log_features = [
        F.log1p(F.greatest(column, F.lit(0))) for column in cards.columns[1:]
    ]
    moments = [F.struct(F.mean(x), F.stddev_pop(x)) for x in log_features]
    num_cards, *stats = cards.agg(F.count("*"), *moments).first()
    if not num_cards:
        return cards.withColumn("segment", F.lit(0))

    standardized = [
        (x - mean) / std if std else F.lit(0.0)
        for x, (mean, std) in zip(log_features, stats)
    ]
    features_df = cards.withColumn("features", array_to_vector(F.array(*standardized)))
    # K-means initialization samples per partition, so fix the layout for reproducible results.
    train_df = features_df.repartition(
        max(num_cards // _CARDS_PER_TASK, _MIN_TASKS), "tvr_azon"
    )
    model = KMeans(k=segments, seed=seed, tol=0.01).fit(
        train_df.sortWithinPartitions("tvr_azon")
    )

    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *cards.columns, segment.cast("int").alias("segment")
    )


def recommend_products(
    spark: SparkSession,
    source: SourceLike,
    count: int = 10,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Return the top ``count`` products per card, excluding banned and already purchased ones.

    A product's ``score`` is the share of cards that purchased it, plus the confidence of every
    receipt-level association rule "A -> product" where the card has purchased A. Rules must meet
    ``min_confidence``, which also limits the number of rules per antecedent to its mean basket
    size divided by that threshold.
    """
    source = open_source(spark, source)
    sales = current_lines(source).where(
        loyalty_card().isNotNull() & (F.col("menny") > 0)
    )
    purchases = (
        sales.where("arukod IS NOT NULL").select("tvr_azon", "arukod").distinct()
    )
    purchases = Snapshot(purchases, "bought").rows
    cards = purchases.groupBy("tvr_azon").agg(F.count("*").alias("products"))

    banned = source.table("cikuzf").select("cik_id").distinct()
    share = (F.col("count") / max(cards.count(), 1)).cast(_SCORE_TYPE).alias("share")
    eligible_products = (
        get_products_by_code(source)
        .join(banned, "cik_id", "left_anti")
        .join(purchases.groupBy("arukod").count(), "arukod")
        .select("arukod", "cik_id", share)
    )
    eligible_products = with_row_numbers(
        eligible_products, "place", [F.desc("share"), "arukod"]
    )
    eligible_products = Snapshot(eligible_products, "on-offer").rows

    # Products beyond this popularity rank can only enter a card's top N through a rule.
    rank_cutoffs = cards.select("tvr_azon", (F.col("products") + count).alias("place"))
    popular = skew_join(
        explode_copies(rank_cutoffs, "place"), eligible_products, "place"
    )
    rule_matches = skew_join(
        purchases.toDF("tvr_azon", "cause"),
        _mine_association_rules(source, min_confidence),
        "cause",
    )
    candidates = (
        popular.select("tvr_azon", "arukod")
        .unionByName(rule_matches.drop("cause"), allowMissingColumns=True)
        .unionByName(
            purchases.withColumn("owned", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("tvr_azon", "arukod")
        .agg(F.sum("confidence").alias("evidence"), F.max("owned").alias("owned"))
        .where("owned IS NULL")
    )
    scored = skew_join(candidates, eligible_products, "arukod").withColumn(
        "score", (F.col("share") + F.zeroifnull("evidence")).cast("double")
    )
    recommendations = get_top_n_per_group(
        scored, ["tvr_azon"], [F.desc("score"), "arukod"], count
    )
    return recommendations.select("tvr_azon", "rank_no", "arukod", "cik_id", "score")


def _mine_association_rules(source: Source, min_confidence: float) -> DataFrame:
    """Derive association rules from both directions of every frequent pair.

    Returns ``cause`` (the antecedent), ``arukod`` (the consequent) and ``confidence``.
    """
    items = Snapshot(basket_items(source), "basket-items").rows
    rules = find_frequent_pairs(items, _MIN_RULE_RECEIPTS).selectExpr(
        "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b) AS (cause, arukod, tries)",
        "baskets",
    )
    confidence = F.col("baskets") / F.col("tries")
    return rules.where(confidence >= min_confidence).select(
        "cause", "arukod", confidence.cast(_SCORE_TYPE).alias("confidence")
    )
