from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from funnelhouse.llm.hamming_trie import find_spanning_edges
from funnelhouse.llm.simhash import drop_near_duplicates, simhash_groups
from funnelhouse.scratch import Scratch
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
)


def _to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def _fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return _to_signed_int64(sum(1 << bit for bit in set_bits))


def _connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def _find_similar_pairs(fingerprints: set[int], max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def _rows() -> list[tuple]:
    rows = [
        (100 * seed + i, generate_text(seed, 300 + 2 * i))
        for seed in range(4)
        for i in range(12)
    ]
    rows += [
        (1000 + i, generate_text(9, 50).upper() if i % 2 else generate_text(9, 50))
        for i in range(30)
    ]
    return (
        rows
        + [(2000, "One"), (2001, "one\n"), (2002, "a b c d e")]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize(
    "max_distance, task_size", [(4, 10_000), (4, 150), (0, 50), (7, 10_000)]
)
def test_trie_join_components_match_brute_force(spark, max_distance, task_size):
    rng, fingerprints = Random(max_distance), [0, 2**64 - 1]
    fingerprints += [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [rng.getrandbits(51) for _ in range(200)]
    for _ in range(600):
        flipped_bits = rng.sample(
            range(64), rng.randint(max_distance - 1, max_distance + 1) % 9
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(_to_signed_int64, fingerprints))
    with Scratch(spark) as scratch:
        df = scratch.store(
            spark.createDataFrame([[f] for f in fingerprints], "fingerprint long")
        )
        edges = collect_tuples(
            find_spanning_edges(df, max_distance, task_size, scratch), "a", "b"
        )
    assert _connected_components(fingerprints, edges) == _connected_components(
        fingerprints, _find_similar_pairs(fingerprints, max_distance)
    )


def test_connects_dense_cluster_without_enumerating_all_pairs(spark):
    cluster_df = spark.range(20_000).selectExpr("shiftleft(id, 20) AS fingerprint")
    with Scratch(spark) as scratch:
        edges = collect_tuples(
            find_spanning_edges(cluster_df, 4, 100_000, scratch), "a", "b"
        )
    assert len(edges) < 5 * 20_000
    assert {a for a, b in edges if b == 0} == {
        number << 20 for number in range(1, 20_000)
    }


def test_groups_match_brute_force_and_deduplicate_to_one_row_each(spark):
    rows = [(doc_id, _fingerprint(text)) for doc_id, text in _rows()]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = _connected_components(
        fingerprints, _find_similar_pairs(fingerprints, 4)
    )
    min_doc_ids = {
        c: min(i for i, f in rows if f in c and i is not None)
        for c in components.values()
    }
    assert max(map(len, components.values())) > 3

    documents_df = create_documents_df(spark, _rows())
    actual = collect_tuples(
        simhash_groups(documents_df), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(actual) == Counter(
        (i, f, min_doc_ids[components[f]]) for i, f in rows
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "key")) == sorted(
        (i, "extra") for i in min_doc_ids.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(create_documents_df(spark, [])).count() == 0
