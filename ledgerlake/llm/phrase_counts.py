"""Compute exact counts of all frequent phrases (n-grams), with one pass per phrase length.

The texts are read once and stored as blocks of dictionary-encoded words. Frequent words are ranked
by frequency, and each block counts its rank pairs in a tiled matrix. The frequent pairs are then
ranked too, so a trigram is also a pair: a prefix rank and a word rank. An n-gram is counted only if
both of its (n-1)-grams are frequent (Apriori pruning), which never drops a frequent phrase.

The vocabulary is never collected or broadcast. Each block receives only the ranks of the words and
phrases it contains. It emits one partial count per distinct pair, hash-partitioned into shards, and
the number of shards grows with the corpus. This prevents task skew from a dominant language, word
or group of duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
)

from ledgerlake.execution import hint_sort_merge_join, materialize_as_parquet
from ledgerlake.llm.batches import (
    iter_block_slices,
    from_byte_buffer,
    list_array,
    sanitize_utf8,
)
from ledgerlake.llm.characters import runs, mix_bits
from ledgerlake.llm.pair_tiles import PairCounts, count_pairs, find_pairs
from ledgerlake.operators.ordering import with_row_numbers

UNDETERMINED = "und"

# Phrases never span a phrase delimiter; word separators only split words.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
DELIMITER_TRANSLATION = bytes.maketrans(
    PHRASE_DELIMITERS + WORD_SEPARATORS,
    b"." * len(PHRASE_DELIMITERS) + b" " * len(WORD_SEPARATORS),
)

# Sentinel for a phrase delimiter's code and rank, and for the rank of an infrequent word or phrase.
NULL_CODE = -1

TEXT_BLOCK_BYTES = 1 << 23
CODES_PER_STRIP = 1 << 12
WORDS_PER_SHARD = 1 << 20
ADDRESSES_PER_PORTION = 1 << 18

# A block has two kinds of rows: chunks of word codes, and dictionary entries mapping code to word.
BLOCK_FIELDS = (
    "block long, place long, codes binary, lang string, word string, count long"
)
PARTIAL_COUNT_FIELDS = (
    "shard long, left array<long>, right array<long>, count array<long>, block long"
)
BLOCK_RANK_FIELDS = "block long, left array<long>, right array<long>, rank array<long>"
PHRASE_FIELDS = "left long, right long, count long, blocks array<long>"


def frequent_phrases(
    docs: DataFrame, max_words: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Find the phrases that occur at least ``min_count`` times within a language.

    ``docs`` has ``text`` and ``lang`` columns. Returns two DataFrames: the phrases, as ``lang``,
    ``words`` (one to ``max_words``) and ``count``; and the total word count ``n`` per ``lang``.
    Only ASCII letters are lower-cased, and overlapping occurrences are counted.
    """
    texts = docs.select(
        coalesce("lang", lit(UNDETERMINED)).alias("lang"),
        sanitize_utf8("text").alias("text"),
    )
    encoded = materialize_as_parquet(texts.mapInArrow(_encode_blocks, BLOCK_FIELDS))
    chunks = encoded.where(isnotnull("codes")).select("block", "place", "codes")
    dictionaries = encoded.where(isnotnull("word")).drop("codes")
    totals = dictionaries.groupBy("lang").agg(F.sum("count").alias("n"))
    (num_words,) = dictionaries.agg(F.sum("count")).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max((num_words or 0) // WORDS_PER_SHARD, parallelism)

    word_counts = dictionaries.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )
    vocabulary = _ranked(word_counts.where(col("count") >= min_count), "lang", "word")
    code_ranks = dictionaries.join(vocabulary.drop("count"), ["lang", "word"])
    ranks = _route_ranks_to_blocks(
        code_ranks.selectExpr("array(block)", "place", "0L", "rank"), 1
    )
    last_words = vocabulary.selectExpr("rank as right", "word")
    ngrams = vocabulary.select("rank", "lang", array("word").alias("words"), "count")
    all_phrases = ngrams.drop("rank")
    for length in range(2, max_words + 1):
        pairs = _frequent_pairs(
            chunks, ranks, length, num_shards, min_count, length < max_words
        )
        if length < max_words:
            # Drop the block lists first: sorting by frequency would put the longest in one task.
            pair_blocks = pairs
            pairs = _ranked(pairs.drop("blocks"), "left", "right")
            pair_blocks = pair_blocks.join(
                hint_sort_merge_join(pairs), ["left", "right"]
            )
            ranks = ranks.union(
                _route_ranks_to_blocks(
                    pair_blocks.select("blocks", "left", "right", "rank"), length
                )
            )
        ngrams = materialize_as_parquet(
            pairs.drop("blocks")
            .join(ngrams.selectExpr("rank as left", "lang", "words"), "left")
            .join(last_words, "right")
            .withColumn("words", array_append("words", col("word")))
            .drop("left", "right", "word")
        )
        all_phrases = all_phrases.unionByName(ngrams.drop("rank"))
    return all_phrases, totals


def _ranked(rows: DataFrame, *identity: str) -> DataFrame:
    return with_row_numbers(rows, [desc("count"), *identity], "rank")


def _route_ranks_to_blocks(ranked: DataFrame, length: int) -> DataFrame:
    """Invert per-pair lists of blocks into per-block lists of ranked pairs."""
    return materialize_as_parquet(
        ranked.mapInArrow(_group_pairs_by_block, BLOCK_RANK_FIELDS)
    ).withColumn("length", lit(length))


def _group_pairs_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_lists, *fields in (batch.columns for batch in _rebatch_pairs(batches)):
        row_indices = np.repeat(
            np.arange(len(block_lists)), block_lists.value_lengths()
        )
        columns = [field.to_numpy()[row_indices] for field in fields]
        grouped = _group_by_destination(block_lists.flatten().to_numpy(), *columns)
        yield pa.record_batch(grouped, ["block", "left", "right", "rank"])


def _rebatch_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pairs, flushing once their block lists total ``ADDRESSES_PER_PORTION`` entries."""
    buffer, remaining = [], ADDRESSES_PER_PORTION
    for pairs in batches:
        while len(pairs):
            ends = np.cumsum(pairs[0].value_lengths().to_numpy(), dtype=np.int64)
            num_rows = min(np.searchsorted(ends, remaining) + 1, len(pairs))
            buffer.append(pairs[:num_rows])
            pairs = pairs[num_rows:]
            remaining = remaining - ends[num_rows - 1]
            if remaining <= 0:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, remaining = [], ADDRESSES_PER_PORTION
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _group_by_destination(
    destinations: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    """Return the distinct destinations and, for each column, a list of values per destination."""
    order = np.argsort(destinations, stable=True)
    group_ids, keys = pd.factorize(destinations[order])
    grouped = (list_array(column[order], group_ids, len(keys)) for column in columns)
    return [pa.array(keys.astype(np.int64)), *grouped]


def _frequent_pairs(
    chunks: DataFrame,
    ranks: DataFrame,
    length: int,
    num_shards: int,
    min_count: int,
    with_blocks: bool,
) -> DataFrame:
    """Return the frequent phrases of ``length`` words as (prefix rank, last word rank) pairs.

    If ``with_blocks`` is set, the ``blocks`` column lists the blocks that contain each phrase.
    """

    def count_block(block_chunks: pa.Table, block_ranks: pa.Table) -> pa.Table:
        return _count_block_phrases(block_chunks, block_ranks, length, num_shards)

    def merge_shard(partials: pa.Table) -> pa.Table:
        return _merge_partial_counts(partials, min_count, with_blocks)

    # Both sides derive from the same table, so re-alias their columns to avoid ambiguity.
    by_block = [
        df.toDF(*df.columns).repartition(num_shards, "block").groupBy("block")
        for df in (chunks, ranks)
    ]
    partials = (
        by_block[0].cogroup(by_block[1]).applyInArrow(count_block, PARTIAL_COUNT_FIELDS)
    )
    by_shard = partials.repartition(num_shards, "shard").groupBy("shard")
    return materialize_as_parquet(by_shard.applyInArrow(merge_shard, PHRASE_FIELDS))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for rows in iter_block_slices(batch["text"], TEXT_BLOCK_BYTES):
            codes, dictionary = _encode_words(batch[rows])
            offsets = np.append(np.arange(0, len(codes), CODES_PER_STRIP), len(codes))
            build_rows = partial(_block_rows, next(block_ids))
            yield build_rows(
                codes=from_byte_buffer(codes, offsets * codes.itemsize, pa.binary())
            )
            yield build_rows(**dictionary)


def _block_rows(block: int, **filled: pa.Array) -> pa.RecordBatch:
    num_rows = max(map(len, filled.values()))
    types = {
        "codes": pa.binary(),
        "lang": pa.string(),
        "word": pa.string(),
        "count": pa.int64(),
    }
    null_columns = {name: pa.nulls(num_rows, dtype) for name, dtype in types.items()}
    keys = {"block": np.full(num_rows, block), "place": np.arange(num_rows)}
    return pa.record_batch(keys | null_columns | filled)


def _encode_words(docs: pa.RecordBatch) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return word codes (``NULL_CODE`` at delimiters) and each code's word, lang and count."""
    joined = b".".join(docs["text"].cast(pa.large_binary()).to_pylist())
    data = np.frombuffer(joined.lower().translate(DELIMITER_TRANSLATION), np.uint8)
    is_delimiter = data == ord(".")
    in_word = ~is_delimiter & (data != ord(" "))
    starts, ends = runs(in_word)
    offsets = np.cumulative_sum(ends - starts, include_initial=True)
    words = from_byte_buffer(data[in_word], offsets).dictionary_encode()

    languages = docs["lang"].dictionary_encode()
    text_ends = np.cumsum(pc.binary_length(docs["text"]).to_numpy() + 1, dtype=np.int64)
    words_per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    language_ids = np.repeat(
        languages.indices.to_numpy().astype(np.int64), words_per_text
    )
    codes, packed_keys = pd.factorize(language_ids << 32 | words.indices.to_numpy())
    dictionary = {
        "lang": languages.dictionary.take(packed_keys >> 32),
        "word": words.dictionary.take(packed_keys & 0xFFFFFFFF),
        "count": pa.array(np.bincount(codes)),
    }
    phrase_boundaries = np.unique(np.searchsorted(starts, np.flatnonzero(is_delimiter)))
    return np.insert(codes.astype("<i4"), phrase_boundaries, NULL_CODE), dictionary


def _count_block_phrases(
    chunks: pa.Table, ranks: pa.Table, length: int, num_shards: int
) -> pa.Table:
    """Count a block's phrases of ``length`` words and hash-partition the counts into shards."""
    codes = np.frombuffer(b"".join(chunks.sort_by("place")["codes"].to_pylist()), "<i4")
    known_codes, _, known_ranks = _ranks_of_length(ranks, 1)
    rank_by_code = np.full(codes.max() + 2, NULL_CODE)
    rank_by_code[known_codes] = known_ranks
    words = phrases = rank_by_code[codes]
    for prefix_length in range(2, length):
        starts = _extensible_positions(phrases)
        *known_pairs, known_ranks = _ranks_of_length(ranks, prefix_length)
        pair_indices = find_pairs(
            *known_pairs, phrases[starts], words[starts + prefix_length - 1]
        )
        phrases = np.full(len(words), NULL_CODE)
        phrases[starts] = np.append(known_ranks, NULL_CODE)[pair_indices]

    starts = _extensible_positions(phrases)
    pairs = count_pairs(phrases[starts], words[starts + length - 1])
    hashes = mix_bits(
        mix_bits(pairs.left.view(np.uint64)) + pairs.right.view(np.uint64)
    )
    shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
    partials = pa.table(
        _group_by_destination(shard_ids, *pairs), ["shard", *PairCounts._fields]
    )
    return partials.append_column("block", pa.repeat(chunks["block"][0], len(partials)))


def _ranks_of_length(ranks: pa.Table, length: int) -> list[np.ndarray]:
    filtered = ranks.filter(pc.equal(ranks["length"], length))
    return [
        pc.list_flatten(filtered[name]).to_numpy() for name in ("left", "right", "rank")
    ]


def _extensible_positions(phrase_ranks: np.ndarray) -> np.ndarray:
    """Return each position ``i`` where frequent phrases start at both ``i`` and ``i + 1``."""
    return np.flatnonzero(
        (phrase_ranks[:-1] != NULL_CODE) & (phrase_ranks[1:] != NULL_CODE)
    )


def _merge_partial_counts(
    partials: pa.Table, min_count: int, with_blocks: bool
) -> pa.Table:
    left, right, counts = (
        pc.list_flatten(partials[name]).to_numpy() for name in PairCounts._fields
    )
    totals = count_pairs(left, right, counts)
    frequent = {
        name: v[totals.count >= min_count] for name, v in totals._asdict().items()
    }
    block_ids, group_ids = np.empty((2, 0), np.int64)
    if with_blocks:
        source_blocks = partials["block"].to_numpy()
        pair_indices = find_pairs(frequent["left"], frequent["right"], left, right)
        order = np.flatnonzero(pair_indices != NULL_CODE)
        order = order[np.argsort(pair_indices[order])]
        block_ids = np.repeat(
            source_blocks, pc.list_value_length(partials["left"]).to_numpy()
        )[order]
        group_ids = pair_indices[order]
    return pa.table(
        frequent | {"blocks": list_array(block_ids, group_ids, len(frequent["count"]))}
    )
