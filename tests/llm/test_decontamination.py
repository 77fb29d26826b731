import re
from collections import Counter
from random import Random

import pytest

from storeferry.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import rows_of, collect_column
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    generate_text,
    table,
    with_edge_case_rows,
)


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items
    ):
        width = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[n : n + width]) for n in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        ",".join(sorted(str(n) for n in matched_ids - {None})),
    )


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


@pytest.mark.parametrize("automaton_bytes", [10_000, 150])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = Random(1)
    items = [(n % 11, generate_text(rng, rng.randint(3, 9), 5)) for n in range(14)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (23, "árvíztűrő"),
        (None, "nul byte"),
    ]
    rows = with_edge_case_rows(
        [generate_text(rng, size, 5).upper() for size in [*range(40, 0, -1), 20_000]]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    contamination = find_contamination(
        docs, benchmark(spark, items), 4, automaton_bytes=automaton_bytes
    )
    result = contamination.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
    )
    assert Counter(rows_of(result)) == Counter(
        (n, *brute_force_contamination(t, items, 4)) for n, t in rows
    )


def test_hit_offsets_index_original_text_for_questions_and_answers(spark):
    text = "Élan \U0001f6d2 said: WHAT is--the  capital?, then twice: Old Town."
    schema = "item_id string, question string, answer string"
    items = table(spark, schema, [("q1", "What is the capital?", "old town")])
    result = find_contamination(
        documents(spark, [(1, text)]), items, 3, ["question", "answer"]
    )
    spans = [text[hit.start : hit.end] for hit in result.first().hits]
    assert spans == [
        "WHAT is--the  capital",
        "Old Town",
    ] and "Exchange" not in get_physical_plan(result)


def test_matches_respect_document_and_word_boundaries(spark):
    texts = ["a b", "c d", "ab c", "b cd", "B, c"]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)).coalesce(1))
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, "b c")]))
    assert clean_docs.columns == docs.columns and collect_column(
        clean_docs, "doc_id"
    ) == [0, 1, 2, 3]


def test_multi_megabyte_benchmark_is_matched_in_single_pass(spark):
    rng = Random(2)
    items = [(n, generate_text(rng, 100)) for n in range(5000)]
    docs = documents(
        spark,
        [(1, f"{items[7][1]} and {items[4999][1]}"), (2, generate_text(rng, 500))],
    )
    result = find_contamination(docs, benchmark(spark, items))
    assert not result.inputFiles()
    assert rows_of(result, "doc_id", "n_hit", "item_ids") == [
        (1, 200, ["4999", "7"]),
        (2, 0, []),
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b")])
    items = benchmark(spark, [(1, "a b")])
    assert rows_of(find_contamination(docs, items.limit(0)), "n_words", "n_hit") == [
        (2, 0)
    ]
    assert find_contamination(docs.limit(0), items).isEmpty()
