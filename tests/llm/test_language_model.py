import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from storeferry.llm.language_model import ModelConfig, MaxEntModel, score_documents
from tests.builders import rows_of
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.workload import workload

SMALL_DESIGN = ModelConfig(
    classes=4, class_size=6, table_bits=10, steps=2, shard_tokens=8000, head_tokens=40
)


def split_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def encode_outputs(outputs):
    return np.array(outputs, "<u4").tobytes()


@pytest.mark.parametrize("history", [[], [3], [5, 1, 7]])
def test_next_token_probabilities_sum_to_one(history):
    rng = np.random.default_rng(7)
    unigram_probs = rng.dirichlet(np.ones(24))
    model = MaxEntModel(unigram_probs, SMALL_DESIGN)
    model.learn(
        [
            encode_outputs(np.arange(5000) * 2 % 24),
            encode_outputs(rng.integers(0, 24, 5000)),
        ]
    )
    prefix_gain, *extended_gains = model.gains(
        [encode_outputs(history), *(encode_outputs([*history, n]) for n in range(24))]
    )
    assert unigram_probs @ 10 ** (
        np.array(extended_gains) - prefix_gain
    ) == pytest.approx(1, abs=1e-5)


def test_skip_gram_feature_captures_dependency_across_random_token():
    rng = np.random.default_rng(8)

    def generate_sequence():
        return encode_outputs(
            np.stack([np.arange(20_000) % 12, rng.integers(12, 24, 20_000)], 1)
        )

    gains = []
    for features in (((1,),), ((1,), (2,))):
        model = MaxEntModel(np.full(24, 1 / 24), ModelConfig(4, 6, features))
        model.learn([generate_sequence()])
        gains.append(model.gains([generate_sequence()])[0])
    assert gains[1] > 1.5 * gains[0] > 0


def test_counts_tokens_exactly_and_learns_word_order_across_shards(spark):
    rng = Random(9)
    pattern = "The cat sat on a mat while dogs ran by".split()
    texts = [
        " ".join(pattern * 20) + " " + generate_text(rng, 30, 2000) for _ in range(150)
    ]
    rows = with_edge_case_rows(texts)
    rows += [
        (-1, " ".join(pattern * 5)),
        (-2, " ".join(pattern[::-1] * 5)),
        (-3, "unseen w1 w2"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_documents(docs, F.col("doc_id") < 0, SMALL_DESIGN).collect()

    counts = Counter(
        token for n, text in rows if (n or 0) >= 0 for token in split_tokens(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        tokens = split_tokens(dict(rows)[row.doc_id])
        num_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            num_known,
            counts.total(),
        )
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert -math.inf < row.score < 0
    forward_doc, reversed_doc = (
        next(row for row in scored if row.doc_id == n) for n in (-1, -2)
    )
    assert (
        forward_doc.score > 0.5 * forward_doc.base_score
        and reversed_doc.score < reversed_doc.base_score
    )


def test_learns_rare_word_order_with_broadcast_or_joined_vocabulary(spark):
    rng = Random(10)
    rare_words = [f"rare{n}" for n in range(60)]
    rows = [
        (n, f"{generate_text(rng, 400, 50)} {' '.join(rare_words)}") for n in range(40)
    ]
    docs = documents(
        spark, [*rows, (-1, " ".join(rare_words)), (-2, " ".join(rare_words[::-1]))]
    )
    join_scores, broadcast_scores = (
        dict(
            rows_of(
                score_documents(docs, F.col("doc_id") < 0, config), "doc_id", "score"
            )
        )
        for config in (SMALL_DESIGN, replace(SMALL_DESIGN, head_tokens=1000))
    )
    assert join_scores[-1] > 0.5 * join_scores[-2]
    assert join_scores == pytest.approx(broadcast_scores)


def test_nested_classes_give_every_output_its_own_probability():
    counts = np.array([900, 40, 7, 2, 1])
    repeats = np.array([1, 9, 83, 700, 1])
    unigram_probs = counts / (counts @ repeats)
    model = MaxEntModel(unigram_probs, SMALL_DESIGN, repeats)
    model.learn([encode_outputs([700, 701, 702, 703] * 50_000)])
    for word in (700, 702):
        prefix_gain, *extended_gains = model.gains(
            [encode_outputs([word]), *(encode_outputs([word, n]) for n in range(794))]
        )
        probs = np.repeat(unigram_probs, repeats) * 10 ** (
            np.array(extended_gains) - prefix_gain
        )
        assert probs.sum() == pytest.approx(1, abs=1e-5) and probs.argmax() == word + 1


def test_table_size_scales_with_training_token_count():
    small, large = (
        MaxEntModel(np.full(24, 1 / 24), SMALL_DESIGN, tokens=n) for n in (10**6, 10**8)
    )
    assert all(
        len(b.seen) > 9 * len(a.seen) for a, b in zip(small.layers, large.layers)
    )


def test_scores_are_zero_without_training_rows(spark):
    scored = score_documents(documents(spark, [(1, "a b")]), F.lit(True), SMALL_DESIGN)
    assert rows_of(scored) == [(1, True, 3, 0, 0, 0, 0)]


def test_weights_are_not_collected_to_driver(spark):
    rng = Random(11)
    docs = documents(spark, [(n, generate_text(rng, 2000, 2000)) for n in range(30)])
    with workload(spark) as metrics:
        scored = score_documents(docs, F.lit(False)).collect()
    assert len(scored) == 30 and all(row.score > row.base_score for row in scored)
    assert metrics.collected_bytes < 1 << 20


def test_combining_shard_updates_per_task_reduces_shuffle_and_preserves_scores(
    spark, monkeypatch
):
    rng, runs = Random(12), []
    docs = documents(spark, [(n, generate_text(rng, 1000, 50)) for n in range(120)])
    config = ModelConfig(table_bits=10, table_growth=1, steps=2, shard_tokens=8000)
    for cores in (8, 2):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with workload(spark) as metrics:
            scores = rows_of(
                score_documents(docs, F.lit(False), config), "doc_id", "score"
            )
        runs.append((dict(scores), metrics.shuffled_bytes))
    (separate_scores, separate_bytes), (combined_scores, combined_bytes) = runs
    assert combined_scores == pytest.approx(separate_scores, rel=1e-4)
    assert combined_bytes < separate_bytes / 2
