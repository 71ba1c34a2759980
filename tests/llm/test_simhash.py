"""Test SimHash fingerprints, the trie self-join and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.execution import create_local_dataframe
from ledgerlake.llm import hamming_join, jobs
from ledgerlake.llm.hamming_join import TrieForest, find_spanning_edges
from ledgerlake.llm.shingles import shingle_hashes, span_hashes
from ledgerlake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from tests.llm.corpora import (
    collect_sorted_rows,
    make_documents_df,
    generate_prose,
    evaluate_column,
    with_conflicting_columns,
    write_tables,
)

ALL_BITS = (1 << 64) - 1


def reference_shingle_hashes(text: str | None, shingle_size: int = 3) -> list[int]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]


def plain_fingerprint(text: str | None) -> int:
    hashes = np.array(reference_shingle_hashes(text), "u8")
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one TWO",
        "É é x\x1cy z",
        "a b c d",
        "a " * 70_000,
    ]
    texts += [generate_prose(1, 40_000)]
    actual = [
        value & ALL_BITS for value in evaluate_column(spark, fingerprint("text"), texts)
    ]
    assert actual == [plain_fingerprint(text) for text in texts]
    assert actual[:3] == [0, 0, 0]
    assert evaluate_column(spark, fingerprint("text"), [None, " "]) == [0, 0]


@pytest.mark.parametrize("seed", [0, 42, ALL_BITS])
def test_span_hashes_match_xxhash_for_all_lengths_and_offsets(seed):
    data = random.Random(0).randbytes(70)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[a:b], seed)
        for a, b in zip(starts, ends, strict=True)
    ]
    assert span_hashes(data, starts, ends, seed).tolist() == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aZÉ😀\x00\x1c\xa0 \t\n\v\f\r", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingles_do_not_cross_document_boundaries(texts, shingle_size):
    hashes, counts = shingle_hashes(pa.array(texts), shingle_size, 42)
    actual = [
        doc_hashes.tolist() for doc_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    assert actual == [reference_shingle_hashes(text, shingle_size) for text in texts]


@settings(deadline=None)
@given(
    st.integers(0, ALL_BITS),
    st.sets(
        st.tuples(st.integers(0, 1), st.frozensets(st.integers(0, 63), max_size=4)),
        min_size=1,
    ),
    st.integers(0, 5),
)
def test_tries_yield_each_pair_within_hamming_distance_once(
    base_fingerprint, variants, max_distance
):
    leaves = sorted(
        (trie, base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
        for trie, flipped_bits in variants
    )
    forest = TrieForest(
        *(np.array(column, np.uint64) for column in zip(*leaves, strict=True))
    )
    actual = [
        tuple(sorted(pair))
        for pairs in forest.close_leaves(max_distance)
        for pair in pairs.T
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(leaves)), 2)
        if leaves[a][0] == leaves[b][0]
        and (leaves[a][1] ^ leaves[b][1]).bit_count() <= max_distance
    ]


def test_splitting_oversized_trie_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(hamming_join, "PAIRS_PER_STEP", 16)
    rng = random.Random(0)
    keys = {-1 ^ sum(1 << bit for bit in rng.sample(range(30), 4)) for _ in range(250)}
    fingerprints_df = create_local_dataframe(
        spark, [(key,) for key in keys], "fingerprint long"
    )
    edges = [(a, b) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= 3]
    expected = reference_connected_components(keys, edges)
    assert 10 < len(set(expected.values())) < len(keys)
    assert (
        reference_connected_components(
            keys, find_spanning_edges(fingerprints_df, 3, 40).collect()
        )
        == expected
    )
    trie_sizes_df = (
        hamming_join._partition_into_tries(fingerprints_df, 3, 40)
        .groupBy("trie")
        .count()
    )
    assert trie_sizes_df.filter("count > 40").isEmpty()


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [row.text for row in jobs.table(spark, sample_dir, "documents").collect()]
    texts += [generate_prose(1, word_count) for word_count in range(800, 1200, 8)]
    data_dir = write_tables(tmp_path, documents=make_documents_df(spark, texts))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    components = reference_connected_components(fingerprints, edges)
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    }
    assert (
        set(map(tuple, jobs.simhash_near_dedup(spark, data_dir).collect())) == expected
    )


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    long_text = generate_prose(1, 20_000)
    unrelated_text = generate_prose(2)
    rows = [
        (None, long_text),
        (7, f"{long_text} a"),
        (7, f"{long_text} a"),
        (3, None),
        (4, " "),
        (None, unrelated_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        near_duplicates(docs_df), "doc_id", "component_id", "root"
    ) == [
        (doc_id, component_id, "own root")
        for doc_id, component_id in [
            (3, 3),
            (4, 3),
            (7, 7),
            (7, 7),
            (None, 7),
            (None, None),
        ]
    ]
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [rows[1], rows[3], rows[5]])
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()
