from collections import Counter
from random import Random

import pytest

from storeferry.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.builders import rows_of
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    generate_text,
    with_edge_case_rows,
)


def brute_force_substring_dedup(rows, window_size):
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    windows = [
        [words[n : n + window_size] for n in range(len(words) - window_size + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        starts = [
            start for start, passage in enumerate(doc_windows) if counts[passage] > 1
        ]
        removed_positions = {start + n for start in starts for n in range(window_size)}
        remaining_text = b" ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_text.decode()


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_passages_meeting_min_length_at_all_offset_pairs(spark):
    rng, texts = Random(4), []
    for first_offset in range(21):
        for second_offset in range(21):
            passage = generate_text(rng, rng.choice([34, 35, 35, 36, 60]))
            for offset in (first_offset, second_offset):
                texts.append(
                    f"{generate_text(rng, offset)}\n{passage}\t{generate_text(rng, offset % 3)}"
                )
    shared_passage = generate_text(rng, 40)
    texts += [f"{generate_text(rng, n)} {shared_passage}" for n in range(200)]
    rows = with_edge_case_rows(
        [
            *texts,
            "a " * 35,
            "b " * 36,
            generate_text(rng, 30_000),
            shared_passage.upper(),
        ]
    )
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), bucket_bytes=100_000
    )
    assert Counter(tuple(row[:4]) for row in result.collect()) == Counter(
        brute_force_substring_dedup(rows, 35)
    )
    assert get_physical_plan(result).count("ReusedExchange") == 2


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (11, 3)])
def test_custom_window_sizes_match_brute_force(spark, window, vocabulary):
    rows = list(
        enumerate(generate_text(Random(size), size, vocabulary) for size in range(70))
    )
    result = remove_repeated_passages(documents(spark, rows), window).drop("removed")
    assert rows_of(result) == list(brute_force_substring_dedup(rows, window))
