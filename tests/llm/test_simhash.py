from collections import Counter
from random import Random

import pytest
import xxhash

from storeferry.llm.groups import with_connected_components
from storeferry.llm.simhash import (
    drop_near_duplicates,
    fingerprint_edges,
    simhash_groups,
)
from tests.builders import rows_of
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    generate_text,
    find_component_min_ids,
    table,
    with_edge_case_rows,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_components(ids, fingerprints):
    return find_component_min_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )


def test_groups_match_brute_force(spark):
    rng = Random(2)
    originals = [generate_text(rng, size) for size in (300, 400, 500, 6000, 5, 4, 3, 2)]
    variants = [
        f"{text.upper()} {generate_text(rng, n)}"
        for text in originals
        for n in (0, 2, 5, 12)
    ]
    rows = with_edge_case_rows([*originals, *variants, "a b " * 600])
    ids = [n for n, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    expected = list(
        zip(ids, map(signed, fingerprints), brute_force_components(ids, fingerprints))
    )
    groups_df = simhash_groups(with_conflicting_columns(documents(spark, rows)))
    assert Counter(
        rows_of(groups_df, "doc_id", "fingerprint", "component_id")
    ) == Counter(expected)
    assert len({group for *_, group in expected}) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("list_length", "part_size", "links_at_once"),
    [(64, 1024, 10**6), (0.01, 3, 10**6), (0, 2, 0)],
)
def test_longer_keys_tiling_and_star_contraction_preserve_components(
    spark, configure, list_length, part_size, links_at_once
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": links_at_once > 0})
    rng, fingerprints = Random(3), set()
    for centre in (rng.getrandbits(64) for _ in range(40)):
        for num_flips in (0, 1, 4, 4, 4, 5):
            positions = rng.sample(range(8), num_flips)
            fingerprints.add(
                centre ^ sum(1 << 8 * byte + rng.randrange(8) for byte in positions)
            )
    fingerprints = sorted(fingerprints)
    rows = [(signed(bits), n, 1) for n, bits in enumerate(fingerprints)]
    nodes = table(spark, "node long, first_id long, copies long", rows)
    edges = fingerprint_edges(
        nodes.select("node"), len(rows), 4, list_length, part_size
    )
    actual = rows_of(
        with_connected_components(nodes, edges, links_at_once),
        "first_id",
        "component_id",
    )
    assert actual == list(
        enumerate(brute_force_components(range(len(fingerprints)), fingerprints))
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        generate_text(Random(seed), 400) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (8, text_c),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, text_d), (None, text_d), (1, None), (2, "")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (None, text_d),
        (1, None),
        (3, f"{text_a} more"),
        (7, text_b),
        (8, text_c),
    ]
    assert rows_of(deduplicated_df, "doc_id", "text") == expected
