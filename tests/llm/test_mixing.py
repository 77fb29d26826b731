import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from storeferry.llm.mixing import mix_sources, plan_mix, word_count
from tests.builders import rows_of
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    with_conflicting_columns,
    generate_text,
    table,
    with_edge_case_rows,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 9 + [
    "B",
    "B",
    "B",
    "a",
    "",
    "\U0001f6d2",
    "\N{FULLWIDTH TILDE}",
    None,
]


def count_tokens(text):
    return len((text or "").encode().split())


def compute_expected_targets(rows, weights=(3, 1, 2)):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[n % len(weights)] for n, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        quotas = {
            s: remaining_budget * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        if not (
            capped_sources := [
                source for source in quotas if quotas[source] > 2 * sizes[source]
            ]
        ):
            return targets | quotas
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(300)] + [
        generate_text(rng, 3000)
    ]
    return [(*row, rng.choice(SOURCES)) for row in with_edge_case_rows(texts)] + [
        (-1, " ", "empty")
    ]


def test_meets_source_token_budgets_regardless_of_partitioning(spark, configure, rows):
    docs = with_conflicting_columns(table(spark, SCHEMA, rows))
    targets = compute_expected_targets(rows)
    plan = plan_mix(docs, word_count("text"), (3, 1, 2), 1.5, 2)
    plan_rows = plan.collect()
    sampled_tokens = Counter()
    for row in plan_rows:
        assert 0 <= row.taken <= 2 * row.size == 2 * count_tokens(row.text)
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        sampled_tokens[row.source] += row.taken
    assert len(plan_rows) == len(rows) and all(
        abs(sampled_tokens[s] - targets[s]) <= 0.5 for s in targets
    )
    assert not re.search("Python|Pandas|Arrow|SinglePartition", get_physical_plan(plan))

    configure({"spark.sql.shuffle.partitions": "9"})
    repartitioned_plan = plan_mix(
        docs.repartition(3), word_count("text"), (3, 1, 2), 1.5, 2
    )
    expected = Counter((row.doc_id, row.taken) for row in plan_rows)
    assert Counter(rows_of(repartitioned_plan, "doc_id", "taken")) == expected


def test_repeats_document_per_epoch_and_truncates_last_at_word_boundary(spark):
    rows = [(1, " á  b\nc d e ", "small"), (2, "v w x y z", "unwanted")]
    mixed = mix_sources(
        table(spark, SCHEMA, rows), {"small": 1}, volume=1.2, max_epochs=4
    )
    expected = [(1, 5, rows[0][1]), (2, 5, rows[0][1]), (3, 2, " á  b")]
    assert rows_of(mixed, "epoch", "taken", "text") == expected


def test_mixed_corpus_matches_planned_token_count_per_document(spark):
    rows = [(n % 250 or None, f"s{n % 3}", "word " * (n % 17)) for n in range(400)] * 2
    docs = table(spark, "doc_id long, source string, text string", rows)

    def collect_token_totals(df):
        totals = df.where("taken > 0").groupBy("doc_id", "source", "size").sum("taken")
        return set(totals.collect())

    plan = plan_mix(docs, word_count("text"), (3, 1, 2), 1.3, 2)
    assert collect_token_totals(
        mix_sources(docs, (3, 1, 2), 1.3, 2)
    ) == collect_token_totals(plan)
