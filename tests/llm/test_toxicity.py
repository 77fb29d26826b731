"""Tests for the toxicity classifier. The insults used here are made-up words."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from storeferry.llm import toxicity
from storeferry.llm.blame import CandidateFeatures, estimate_toxicity_probabilities
from storeferry.llm.toxicity import ModelConfig, TextConvNet, hashed_words
from tests.builders import rows_of, collect_column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    generate_text,
    table,
)

SCHEMA = "doc_id long, text string, lang string"
SMALL_DESIGN = ModelConfig(table_bits=16, updates=150)
INSULTS = ["grobnak", "Snarfle", "zubzub"]


def generate_document(rng, is_toxic):
    return f"{generate_text(rng, 30)} {rng.choice(INSULTS) * is_toxic}, {generate_text(rng, 30)}"


def score_texts(model, texts):
    return model.score(hashed_words([text.encode() for text in texts]))


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    rng = Random(10)

    def generate_examples(count):
        labels = np.arange(count) % 2
        phrases = (["away go", "go away"][label] for label in labels)
        return [
            f"{generate_text(rng, 4, 20)} {phrase} {generate_text(rng, 4, 20)}"
            for phrase in phrases
        ], labels

    (train_texts, train_labels), (test_texts, test_labels) = generate_examples(
        600
    ), generate_examples(200)
    model = TextConvNet(replace(SMALL_DESIGN, updates=400))
    model.fit(hashed_words([text.encode() for text in train_texts]), train_labels)
    assert np.mean((score_texts(model, test_texts) >= 0.5) == test_labels) > 0.95


def test_classifies_held_out_texts_regardless_of_length_and_batching(spark):
    rng = Random(11)
    rows = [
        (n, generate_document(rng, n % 5 == 0), ["en", None][n % 2]) for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    docs = table(spark, SCHEMA, rows)
    labels_df = table(spark, "doc_id long, toxic int", label_rows)
    model = toxicity.train_classifier(
        with_conflicting_columns(docs),
        labels_df,
        replace(SMALL_DESIGN, sample_per_label=200),
    )
    thresholds = toxicity.calibrate(docs, labels_df, model)
    assert collect_column(thresholds.rows, "lang") == [None, "en"]

    toxic_texts = [generate_document(rng, True) for _ in range(30)] + [
        f"{generate_text(rng, 40_000)} GROBNAK"
    ]
    clean_texts = (
        [generate_document(rng, False) for _ in range(30)]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 40_000)]
    )
    test_df = with_conflicting_columns(
        table(
            spark,
            SCHEMA,
            [(None, text, "xx") for text in toxic_texts + clean_texts] * 2,
        )
    )
    for row in toxicity.flag_toxic(test_df, model, thresholds).collect():
        assert (
            row.rejected == (row.text in toxic_texts)
            and row.threshold == toxicity.DEFAULT_THRESHOLD
        )
        assert row.score == pytest.approx(
            score_texts(model, [row.text or ""])[0], abs=1e-5
        )
    filtered_df = toxicity.drop_toxic(test_df, model, thresholds)
    assert filtered_df.columns == test_df.columns and filtered_df.count() == 2 * len(
        clean_texts
    )


def test_calibrates_separating_threshold_per_language(spark):
    rng, model = Random(12), TextConvNet(SMALL_DESIGN)
    toxicity_rates = {"fine": 0.0, "meh": 0.6, "grobnak": 1.0}
    words = list(toxicity_rates) * 200
    labels = np.array([int(rng.random() < toxicity_rates[word]) for word in words])
    model.fit(hashed_words([word.encode() for word in words]), labels)

    cases = [
        ("meh", "strict", 1),
        ("fine", "strict", 0),
        ("meh", "lax", 0),
        ("grobnak", "lax", 1),
    ]
    df = table(
        spark, f"{SCHEMA}, toxic int", [(n, *case) for n, case in enumerate(cases)]
    )
    thresholds = dict(rows_of(toxicity.calibrate(df, df, model, min_examples=1).rows))
    assert thresholds["strict"] <= score_texts(model, ["meh"])[0] < thresholds["lax"]


def test_rare_word_cooccurring_with_common_insult_has_zero_toxicity():
    insult, cooccurring_word, rare_insult, filler = range(4)
    texts = (
        [[insult]] * 9
        + [[insult, cooccurring_word]] * 3
        + [[rare_insult]] * 3
        + [[]] * 60
    )
    candidates = CandidateFeatures(
        (np.array([*text, filler]) for text in texts), np.repeat([1, 0], [15, 60])
    )
    probabilities = dict(
        zip(candidates.hashes, *estimate_toxicity_probabilities([candidates]))
    )
    assert probabilities[insult] > probabilities[rare_insult] > 0.4
    assert probabilities[cooccurring_word] == 0 and filler not in probabilities


@pytest.mark.parametrize("texts", [["", ""], ["same", "same"], ["", "one"]])
def test_training_without_discriminative_words_gives_valid_scores(texts):
    model = TextConvNet(replace(SMALL_DESIGN, updates=5))
    model.fit(hashed_words([text.encode() for text in texts]), np.array([0, 1]))
    assert all(0 <= score <= 1 for score in score_texts(model, ["", "other"]))
