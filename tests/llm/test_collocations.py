"""Tests for collocation mining against a naive counting reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.execution import create_local_dataframe
from ledgerlake.llm import collocations, jobs, pair_tiles, phrase_counts
from ledgerlake.llm.collocations import PhraseConfig, score_phrases, top_collocations
from ledgerlake.llm.sql import TOP_COLLOCATIONS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_sorted_rows, run_sql, with_conflicting_columns


def make_corpus_df(spark, rows):
    df = create_local_dataframe(spark, rows, "lang string, text string")
    return with_conflicting_columns(df.repartition(3))


def compute_expected_collocations(rows, config):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, config.max_words + 1):
                ngrams = zip(*(words[start:] for start in range(size)))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    result = []
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(ngram): ngram
            for ngram in counts
            if len(ngram) > 1 and counts[ngram] >= config.min_count
        }
        scored = []
        for phrase, words in candidates.items():
            phrase_count, split_counts = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            containing_ngrams = {
                ngram
                for other, ngram in candidates.items()
                if f" {phrase} " in f" {other} "
            }
            if all(
                100 * counts[longer] < config.nested_percent * phrase_count
                for longer in containing_ngrams - {words}
            ):
                splits = [
                    (10**6 * phrase_count * phrase_count // (x * y), x, y)
                    for x, y in split_counts
                ]
                score, left_count, right_count = min(splits, key=lambda split: split[0])
                scored.append(
                    (phrase, phrase_count, left_count, right_count, total_words, score)
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], start=1)
        ]
    return sorted(result, key=repr)


@pytest.mark.parametrize("is_weighted", [False, True])
def test_dense_and_sparse_tile_counts_match_counter(monkeypatch, is_weighted):
    rng, dense_sizes = np.random.default_rng(0), []
    left, right = np.minimum(rng.zipf(1.2, (2, 60_000)), 2**36)
    weights = rng.integers(1, 2**30, len(left)) if is_weighted else np.ones_like(left)
    original_count_dense = pair_tiles._count_dense
    monkeypatch.setattr(
        pair_tiles,
        "_count_dense",
        lambda indices, pair_weights: dense_sizes.append(len(indices))
        or original_count_dense(indices, pair_weights),
    )
    expected = Counter()
    for *pair, weight in zip(left, right, weights, strict=True):
        expected[*pair] += weight
    actual = pair_tiles.count_pairs(left, right, weights if is_weighted else None)
    assert sorted(zip(*actual, strict=True)) == sorted(
        (*pair, n) for pair, n in expected.items()
    )
    assert 0 < dense_sizes[0] < len(left)


@pytest.mark.parametrize("rules", [PhraseConfig(), PhraseConfig(5, 4, 30, 25)])
def test_collocations_match_reference_across_many_blocks(spark, monkeypatch, rules):
    monkeypatch.setattr(phrase_counts, "TEXT_BLOCK_BYTES", 2000)
    monkeypatch.setattr(phrase_counts, "CODES_PER_STRIP", 50)
    rng = random.Random(1)
    words = [
        "New York",
        "new YORK city",
        "É",
        "é",
        "￮",
        "😀",
        "a\xa0b",
        "x-y",
        "\0",
        *"pqrs",
    ]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r"]

    def generate_text(size):
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))

    rows = [
        (rng.choice(["en", "de", None, "und", ""]), generate_text(n))
        for n in range(150)
    ]
    rows += [("en", None), ("none", ""), ("stops", "..."), ("long", "la " * 100_000)]
    rows += [("copies", "once upon a time there was")] * 12
    assert collect_sorted_rows(
        top_collocations(make_corpus_df(spark, rows), rules)
    ) == compute_expected_collocations(rows, rules)


def test_pairs_shared_by_all_blocks_are_grouped_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(phrase_counts, "ADDRESSES_PER_PORTION", 500)
    ids = np.arange(100)
    pairs = {
        "blocks": [list(range(40))] * 100,
        "left": ids,
        "right": ids + 1,
        "rank": ids + 2,
    }
    input_batches = [
        pa.record_batch(pairs)[start:end] for start, end in ((0, 3), (3, 3), (3, 100))
    ]
    output_batches = [
        batch.to_pylist()
        for batch in phrase_counts._group_pairs_by_block(input_batches)
    ]
    assert (
        max(sum(len(group["rank"]) for group in batch) for batch in output_batches)
        <= 540
    )
    emitted_pairs = [
        (group["block"], *entry)
        for batch in output_batches
        for group in batch
        for entry in zip(group["left"], group["right"], group["rank"], strict=True)
    ]
    assert sorted(emitted_pairs) == [
        (block, n, n + 1, n + 2) for block in range(40) for n in range(100)
    ]


def test_frequency_sort_excludes_blocks_column(spark, monkeypatch):
    columns = []
    original_ranked = phrase_counts._ranked
    monkeypatch.setattr(
        phrase_counts,
        "_ranked",
        lambda df, *args: columns.extend(df.columns) or original_ranked(df, *args),
    )
    phrases_df, _ = phrase_counts.frequent_phrases(
        make_corpus_df(spark, [("en", "a b c")] * 3), 3, 3
    )
    assert phrases_df.count() == 6
    assert "left" in columns and "blocks" not in columns


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark, monkeypatch):
    base_count = 3 * 10**14
    counts = {
        "x": base_count + 1,
        "y": 2 * base_count,
        "z": base_count + 2,
        "x y": base_count,
        "y z": base_count,
        "x y z": base_count,
    }
    rows = [("en", phrase.split(), count) for phrase, count in counts.items()]
    tables = (
        create_local_dataframe(
            spark, rows, "lang string, words array<string>, count long"
        ),
        create_local_dataframe(spark, [("en", 5 * base_count)], "lang string, n long"),
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: tables)
    assert collect_sorted_rows(score_phrases(None)) == [
        ("en", "x y z", base_count, base_count + 1, base_count, 5 * base_count, 999_999)
    ]


@pytest.mark.parametrize("rows", [[], [("en", "too rare"), (None, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert top_collocations(make_corpus_df(spark, rows)).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.phrase_collocations(spark, sample_dir).toArrow()
    assert len(result) > 100
    assert_same_rows(result, run_sql(TOP_COLLOCATIONS_SQL, sample_dir))
