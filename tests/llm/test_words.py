import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storeferry.llm.batches import annotate
from storeferry.llm.words import ALPHANUMERIC_WORD, SPACED_WORD, Words, window_hashes
from tests.builders import rows_of
from tests.llm.corpora import documents

TEXTS = st.lists(st.text("abAZ9 \n\t\x0b\0_.é\xa0\U0001f6d2", max_size=60), max_size=5)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([SPACED_WORD, ALPHANUMERIC_WORD]))
def test_words_and_offsets_match_regex(texts, pattern):
    words = Words([text.encode() for text in texts], pattern)
    matches = [match for text in texts for match in re.finditer(pattern, text)]
    assert words.counts.tolist() == [len(re.findall(pattern, text)) for text in texts]
    assert words.spaced()[0].decode() == "".join(f"{match[0]} " for match in matches)
    assert words.code_points(words.owners, words.ends).tolist() == [
        m.end() for m in matches
    ]


def test_word_hash_depends_on_every_byte():
    pad_lengths = [(before, after) for before in range(40) for after in range(9)]
    variants = {
        b"a" * n + byte + b"a" * m for n, m in pad_lengths for byte in (b"a", b"\0")
    }
    space_hashes, newline_hashes = (
        Words([sep.join(variants)]).hashes().tolist() for sep in (b" ", b"\n\n\n")
    )
    assert space_hashes == newline_hashes and len(set(space_hashes)) == len(variants)


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [tuple(values[n : n + width]) for n in range(len(values) - width + 1)]
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_annotate_passes_complete_texts_regardless_of_batching(spark):
    sizes = [3_000_000, 0, 700_000, 700_000, 1]
    docs = documents(spark, [(n, "x" * size) for n, size in enumerate(sizes)])
    annotated_df = annotate(
        docs, "size long", lambda texts: [[len(t) for t in texts]], "text"
    )
    assert rows_of(annotated_df, "doc_id", "size") == list(enumerate(sizes))
