"""Tests for the table-level queries and the pipeline on sample, synthetic and empty tables."""

import html
import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from storeferry.llm import queries
from storeferry.session import JobPool
from storeferry.sources.files import Snapshot
from tests.builders import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    generate_text,
    table,
)

TABLES = ("documents", "benchmark", "labels", "pages", "embeddings")
SQL_BY_QUERY = {
    queries.contamination_report: queries.CONTAMINATION_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_embeddings: queries.EMBEDDING_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    folder = data_dir / "sf0.001"
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    actual = query(spark, str(folder)).toArrow()
    sort_key = expected.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def test_page_texts_extracts_only_article_content(spark, data_dir):
    folder = data_dir / "sf0.1"
    texts = dict(rows_of(queries.page_texts(spark, str(folder)), "page_id", "text"))
    for page in pq.read_table(folder / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<.*?>", article)
        )
        assert texts[page["page_id"]] == "\n\n".join(filter(None, blocks))


def test_toxicity_f1_score_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).where("held_out")
    labels_df = queries.read_table(spark, folder, "labels")
    pairs = rows_of(scored_df.join(labels_df, "doc_id"), "predicted", "toxic")
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.85


def test_empty_tables_return_empty_results(spark, data_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.page_texts,
        *SQL_BY_QUERY,
    ]
    with JobPool(spark, workers=4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


def test_each_stage_affects_only_its_target_document(spark, data_dir):
    folder, rng = data_dir / "sf0.01", Random(14)
    benchmark_text = pq.read_table(folder / "benchmark.parquet")["text"][0].as_py()
    texts = dict(
        enumerate([generate_text(rng, 400) for _ in range(20)] + EDGE_CASE_TEXTS[3:])
    )
    # The insults and the email address are synthetic test data.
    texts[100] = f"{generate_text(rng, 50)} you stupid idiot, moron, scum and trash"
    texts[101] = f"{texts[0]} again"
    texts[102] = (
        f"{generate_text(rng, 50)} {benchmark_text.upper() if benchmark_text.isascii() else benchmark_text}"
    )
    texts[103] = "write to someone@example.org"
    rows = [(n, text, "en", f"s{n % 3}", len(text)) for n, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_conflicting_columns(table(spark, schema, [*rows, rows[1], (None,) * 5]))

    expected = texts | {None: None}
    for (name, stage), target_id in zip(corpus_pipeline.STAGES, (100, 101, 102, 103)):
        schema = docs.dtypes
        docs = Snapshot(stage(spark, docs, str(folder)), name).rows
        del expected[target_id]
        expected |= {103: "write to [EMAIL]"} if target_id == 103 else {}
        assert (
            docs.dtypes == schema and dict(rows_of(docs, "doc_id", "text")) == expected
        ), name
    assert docs.count() == len(expected)

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(folder)).collect()
    word_count = sum(len((text or "").encode().split()) for text in expected.values())
    assert all(len(row.text.encode().split()) == row.taken for row in mixed_rows)
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        1.5 * word_count, abs=2
    )
