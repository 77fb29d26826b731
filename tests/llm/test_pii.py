"""Tests for PII detection and redaction. All names, addresses, numbers and passwords are synthetic."""

import re
import time
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeferry.llm.crf import Graph, SkipChainCRF
from storeferry.llm.pii import find_personal_data, masked, redact, train_tagger
from storeferry.llm.pii_examples import generate_synthetic_examples
from storeferry.llm.pii_patterns import pattern_spans
from tests.builders import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, documents

TEXT_FRAGMENTS = [
    *"a_.@+- ()0é",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    ".007",
    "4111 1111",
    "11111111",
    "+1 55",
]


def brute_force_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(digits):
        luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        checksum = sum(
            luhn_doubled[d] if n % 2 else d for n, d in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(extract_digits(m))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(documents(spark, [])))


def tag_and_mask(tagger, text):
    return masked(text, tagger.spans([text.encode()])[0])


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3, max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == brute_force_pii_spans(text)


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "a.", "+1", "a@"])
def test_scans_repetitive_input_in_linear_time(piece):
    start_time = time.process_time()
    assert pattern_spans(piece * 200_000 + " @ 1") == []
    assert time.process_time() - start_time < 10


def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(13)
    crf = SkipChainCRF(3, sweeps=10)
    crf.known = pd.Index(np.arange(5, dtype=np.uint64))
    crf.weights, crf.transitions = rng.normal(size=(3, 6)), rng.uniform(-1, 1, (3, 3))
    crf.agreement[:] = 0.8
    chain_edges = [(0, 1), (2, 3), (3, 4)]
    empty = np.zeros(0, int)
    for skip_edges, tolerance in (([(1, 3)], 1e-9), ([(1, 3), (0, 2)], 0.02)):
        exact = np.zeros((3, 5))
        for labels in product(range(3), repeat=5):
            score = crf.weights[labels, range(5)].sum()
            score += sum(crf.transitions[labels[a], labels[b]] for a, b in chain_edges)
            score += sum(0.8 * (labels[a] == labels[b]) for a, b in skip_edges)
            exact[labels, range(5)] += np.exp(score)
        edges = np.transpose(chain_edges), np.transpose(skip_edges)
        graph = Graph(crf.known.to_numpy()[None], np.arange(5), empty, empty, *edges)
        assert crf.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_name_cue_propagates_to_distant_mentions_only_within_document(tagger):
    suffix = "and so on " * 3000 + "Later, Halloway left Boston."
    assert (
        tag_and_mask(tagger, f"We wrote to Dr. Halloway {suffix}").count("[NAME]") == 2
    )
    spans_with_cue, spans_without_cue = tagger.spans(
        [b"We wrote to Dr. Halloway today.", suffix.encode()]
    )
    assert len(spans_with_cue) == 1 and spans_without_cue == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("my name is john smith", "my name is [NAME]"),
        (
            "hello, my name is halloway and it is late",
            "hello, my name is [NAME] and it is late",
        ),
        (
            "I met Dr. Halloway, but halloway left.",
            "I met Dr. [NAME], but [NAME] left.",
        ),
    ],
)
def test_detects_lowercase_names(tagger, text, expected):
    assert tag_and_mask(tagger, text) == expected


def test_does_not_mask_common_words_after_name_cue(tagger):
    text = "Dear friends, this was written by hand and my name is not on it."
    assert tag_and_mask(tagger, text) == text


def test_detects_held_out_entities(spark, tagger):
    examples = generate_synthetic_examples(documents(spark, []), examples=200, seed=1)
    predicted_spans = tagger.entities([text.encode() for text, _ in examples])
    predicted, expected = (
        {
            (n, kind, pos)
            for n, spans in enumerate(spans_by_doc)
            for kind, *bounds in spans
            for pos in range(*bounds)
        }
        for spans_by_doc in (predicted_spans, [spans for _, spans in examples])
    )
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_spans_use_character_offsets_and_patterns_override_model(spark, tagger):
    text = "é\U0001f6d2 password=Jo77x9@example.org, password=c1f6c02f845bf3028d or 10.0.0.255"
    (row,) = find_personal_data(
        with_conflicting_columns(documents(spark, [(None, text)])), tagger
    ).collect()
    detected = [f"{span.kind} {text[span.start : span.end]}" for span in row.spans]
    assert detected == [
        "email Jo77x9@example.org",
        "secret c1f6c02f845bf3028d",
        "ip 10.0.0.255",
    ]


def test_redacts_only_rows_with_pii(spark, tagger):
    pii_rows = [(0, "call +4111 1111 1111 116 or 1.2.3.4@example.org now")] * 2
    clean_rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "Licensed under the GNU General Public License."], 1
        )
    )
    docs = with_conflicting_columns(
        documents(spark, pii_rows + clean_rows).withColumn("n_chars", F.length("text"))
    )
    result = redact(docs, tagger)
    expected = [(0, "call [PHONE] or [EMAIL] now")] * 2 + clean_rows
    assert result.dtypes == docs.dtypes
    assert rows_of(result, "doc_id", "text") == expected
    assert result.where("n_chars <> length(text)").isEmpty()
