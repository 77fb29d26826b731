"""Queries that run each corpus operator on a full table in a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.llm import toxicity
from storeferry.llm.capture_index import build_index
from storeferry.llm.decontamination import find_contamination
from storeferry.llm.embeddings import embedding_groups
from storeferry.llm.language_model import score_documents
from storeferry.llm.main_text import extract_main_text
from storeferry.llm.mixing import plan_mix, word_count
from storeferry.llm.pii import find_personal_data, train_tagger
from storeferry.llm.pii_examples import generate_synthetic_examples
from storeferry.llm.pii_patterns import PATTERN_KINDS, Span
from storeferry.llm.simhash import simhash_groups
from storeferry.llm.substrings import remove_repeated_passages
from storeferry.llm.warc import write_archives
from storeferry.sources.files import Folder, Snapshot, create_scratch_folder

BENCHMARK_WINDOW = 10
SIMHASH = {"shingle": 4, "distance": 4}
MIX = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to split by file or row group."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = Folder(spark, path).size_in_bytes()
    num_partitions = min(
        size_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    should_repartition = (
        size_bytes <= _ROW_GROUP_BYTES and len(df.inputFiles()) < num_partitions
    )
    return df.repartition(num_partitions) if should_repartition else df


def in_fold(num_folds: int, fold: int = 2) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def train_toxicity_filter(
    spark: SparkSession, folder: str
) -> tuple[toxicity.TextConvNet, Snapshot]:
    """Train the classifier and calibrate its thresholds, holding out a quarter of the labels."""
    docs = read_table(spark, folder, "documents")
    labels_df = read_table(spark, folder, "labels").where(~in_fold(4))
    model = toxicity.train_classifier(docs, labels_df)
    return model, toxicity.calibrate(docs, labels_df, model)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap in words, and which items it matches."""
    docs, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    return score_documents(read_table(spark, folder, "documents"), held_out=in_fold(7))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, which have no capture timestamp, and return the merged archive index."""
    archive_folder = create_scratch_folder(spark, "archives")
    write_archives(
        read_table(spark, folder, "pages"), archive_folder, fetched_at=F.lit(None)
    )
    return build_index(archive_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(read_table(spark, folder, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and classify it at the default and per-language thresholds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return toxicity.flag_toxic(docs, *train_toxicity_filter(spark, folder)).select(
        "doc_id",
        in_fold(4).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash_groups(read_table(spark, folder, "documents"), **SIMHASH)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_table(spark, folder, "documents")
    sizes = Snapshot(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    plan_df = plan_mix(sizes.rows, F.col("size"), **MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's same-label neighbour count and near-duplicate group."""
    return embedding_groups(read_table(spark, folder, "embeddings"), cosine=0.93)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's pattern match counts, a digest of those matches, and all PII spans."""
    docs = read_table(spark, folder, "documents")
    tagged_df = find_personal_data(
        docs, train_tagger(generate_synthetic_examples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return tagged_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
    )
    return F.array_join(entries, ",")


# Reference implementations in DuckDB SQL, used by the tests to verify the queries above.

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)),
starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts),
windows AS (
    SELECT item_id::TEXT AS item, least(len(words), 10) AS width, words[start:start + 9] AS passage
    FROM starts WHERE doc_id IS NULL AND len(passage) = width),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word
    FROM (SELECT doc_id, start, words[start:start + width - 1] AS passage
          FROM starts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL)
    JOIN windows USING (passage))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
               AS refers_to
    FROM pages)
SELECT * EXCLUDE (refers_to), if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
verdicts AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN verdicts USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""
