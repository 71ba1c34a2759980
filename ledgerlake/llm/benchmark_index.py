"""Token window (n-gram) extraction, and a benchmark index with one entry per equivalence class.

Items are tokenized in two modes: literally and as templates. In each mode, indistinguishable items
form an equivalence class, and only its first item is indexed. A window shared by many classes is
boilerplate, such as an instruction. An item's ``own`` tokens are those outside any boilerplate.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_and,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.execution import materialize
from ledgerlake.llm.batches import (
    iter_block_slices,
    map_texts,
    sanitize_utf8,
    struct_array,
)
from ledgerlake.llm.characters import mix_bits, window_hashes
from ledgerlake.llm.question_templates import WORD, Canonicaliser, Tokens
from ledgerlake.llm.rows import row_key
from ledgerlake.operators.skew import salted_join, compute_salt, salt_bitmap_agg

WINDOW_FIELDS = """
    window_hash long, is_template boolean, position long, n_tokens long, n_words double, start long,
    end long, width int, slots array<struct<position: long, type: tinyint, value: long>>"""

WINDOW_KEY = ("window_hash", "is_template", "width")

FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 28


class BenchmarkIndex:
    """Index of benchmark items (``members``) and each class's ``windows`` of ``width`` tokens.

    Each window has its class in ``row_key``, its non-boilerplate token positions in ``own`` and the
    class's count of such tokens in ``n_own``. ``is_seed`` marks windows that can start a match.
    Windows occurring more than ``boilerplate_threshold`` times are boilerplate and are not seeds,
    except for the rarest window of a class that contains only boilerplate.
    """

    def __init__(self, benchmark: DataFrame, width: int, boilerplate_threshold: int):
        items = benchmark.select("item_id", "text").toDF("doc_id", "text").distinct()
        signature = map_texts("text", _signatures, "pattern long, wording long")
        hashed_items = items.select(
            row_key().alias("item"), "text", signature.alias("signature")
        )
        self.members = materialize(hashed_items.select("item", "text", "signature.*"))

        def select_widest_windows(
            tokens: Tokens, hashes: np.ndarray, size: int
        ) -> np.ndarray:
            lengths = np.bincount(tokens.texts)[tokens.texts[: len(hashes)]]
            return np.flatnonzero(np.minimum(lengths, width) == size)

        extracted = _extract_windows(
            _build_item_classes(self.members),
            range(1, width + 1),
            select_widest_windows,
        )
        windows = materialize(
            extracted.filter(col("row_key.is_template") == col("is_template"))
        )
        window_counts = windows.groupBy(*WINDOW_KEY).count()
        width_stats = (
            window_counts.groupBy("width").agg(F.sum("count"), F.max("count")).collect()
        )
        self.count = sum(total for _, total, _ in width_stats)
        self.has_stock = any(
            max_count > boilerplate_threshold for _, _, max_count in width_stats
        )
        self._widths = sorted(row.width for row in width_stats)
        self._filter = _BloomFilter(windows, self.count)
        if self.has_stock:
            self.windows = materialize(
                _flag_boilerplate_windows(windows, boilerplate_threshold)
            )
        else:
            defaults = {
                "own": window_positions("position"),
                "n_own": col("n_tokens"),
                "is_seed": lit(True),
            }
            self.windows = windows.withColumns(defaults)

    def probes(self, docs: DataFrame, min_width: int) -> DataFrame:
        """Return the candidate windows in ``docs`` that pass the Bloom filter.

        Windows shorter than ``min_width`` must start and end on sentence boundaries.
        """
        bloom_filter = self._filter

        def select_candidates(
            tokens: Tokens, hashes: np.ndarray, width: int
        ) -> np.ndarray:
            starts = bloom_filter.candidates(hashes)
            is_boundary = np.append(tokens.opens_sentence, True)
            return starts[
                (width >= min_width) | is_boundary[starts] & is_boundary[starts + width]
            ]

        return _extract_windows(
            docs.select(row_key(), "text"), self._widths, select_candidates
        )


def window_positions(start_col: str) -> Column:
    """Return the token positions covered by the window starting at ``start_col``."""
    return sequence(start_col, col(start_col) + col("width") - 1)


class _BloomFilter:
    """A Bloom filter with two probes over the ``window_hash`` of ``count`` windows."""

    def __init__(self, windows: DataFrame, count: int):
        num_bits = min(FILTER_BITS_PER_WINDOW << count.bit_length(), MAX_FILTER_BITS)
        self._mask = num_bits - 1
        probes = array("window_hash", shiftrightunsigned("window_hash", 32))
        cells = (
            windows.select(explode(probes).alias("probe"))
            .groupBy(shiftright(col("probe").bitwiseAND(self._mask), 6))
            .agg(bit_or(expr("shiftleft(1L, int(probe & 63))")))
            .toArrow()
        )
        self._cells = np.zeros(num_bits // 64, np.int64)
        self._cells[cells[0].to_numpy()] = cells[1].to_numpy()

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        first_probe_hits = np.flatnonzero(self._has(hashes))
        return first_probe_hits[self._has(hashes[first_probe_hits] >> 32)]

    def _has(self, probes: np.ndarray) -> np.ndarray:
        return self._cells[(probes & self._mask) >> 6] >> (probes & 63) & 1 == 1


def _signatures(texts: pa.Array) -> pa.Array:
    """Hash each text's template (including where values repeat) and its literal wording."""
    literal, templated = Canonicaliser().read(texts)
    token_keys = mix_bits(
        templated.values + mix_bits(templated.texts.astype(np.uint64))
    )
    _, first_indices, inverse = np.unique(
        token_keys, return_index=True, return_inverse=True
    )
    repeat_distances = (np.arange(len(inverse)) - first_indices[inverse]).astype(
        np.uint64
    )
    pattern = _sequence_hashes(templated, templated.template() + repeat_distances)
    wording = _sequence_hashes(literal, literal.values) + mix_bits(pattern)
    return struct_array(pattern=pattern.view(np.int64), wording=wording.view(np.int64))


def _sequence_hashes(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    offsets = tokens.text_bounds()
    positions = (np.arange(len(hashes)) - offsets[tokens.texts] + 1).astype(np.uint64)
    terms = mix_bits(hashes + mix_bits(positions))
    return np.diff(np.cumulative_sum(terms, include_initial=True)[offsets])


def _build_item_classes(members: DataFrame) -> DataFrame:
    """Return the ``row_key`` and first item's ``text`` for each literal and template class."""
    first_item = F.min(struct("item", "wording", "text")).alias("first")
    class_key = struct("is_template", "pattern", "first.wording", "size", "first.item")
    return (
        members.withColumn("is_template", explode(lit([False, True])))
        .groupBy("is_template", "pattern", when(~col("is_template"), col("wording")))
        .agg(F.count("*").alias("size"), first_item)
        .select(class_key.alias("row_key"), "first.text")
    )


def _flag_boilerplate_windows(windows: DataFrame, threshold: int) -> DataFrame:
    salted = windows.select("*", compute_salt("row_key", "position"))
    window_counts = salted.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("uses"), salt_bitmap_agg()
    )
    is_boilerplate = col("uses") > threshold
    by_class = Window.partitionBy("row_key")
    boilerplate_start = when(is_boilerplate, col("position"))
    boilerplate_bounds = {
        "stock_until": F.max(boilerplate_start + col("width")).over(
            by_class.orderBy("position")
        ),
        "stock_from": F.min(boilerplate_start).over(by_class.orderBy(desc("position"))),
    }

    def is_outside_boilerplate(position: Column) -> Column:
        is_in_boilerplate = (position < col("stock_until")) | (
            position >= col("stock_from")
        )
        return ~is_in_boilerplate.eqNullSafe(True)

    # Windows overlap, so each one after the first contributes only its last token.
    last_pos = col("position") + col("width") - 1
    new_positions = F.filter(
        "own", lambda pos: (pos == last_pos) | (col("position") == 0)
    )
    seed_rank = struct(
        (F.size("slots") == col("width")).alias("is_wordless"), "uses", "position"
    )
    is_fallback_seed = bool_and(is_boilerplate).over(by_class) & (
        seed_rank == F.min(seed_rank).over(by_class)
    )
    return (
        salted_join(salted, window_counts, WINDOW_KEY)
        .withColumns(boilerplate_bounds)
        .withColumn(
            "own", F.filter(window_positions("position"), is_outside_boilerplate)
        )
        .withColumns(
            {
                "n_own": F.sum(F.size(new_positions)).over(by_class),
                "is_seed": ~is_boilerplate | is_fallback_seed,
            }
        )
        .select(*windows.columns, "own", "n_own", "is_seed")
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    selector: Callable[[Tokens, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Extract the windows of ``texts`` (``row_key``, ``text``) that ``selector`` picks by hash."""
    canonicaliser = Canonicaliser()

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"])
        ):
            for is_template, tokens in zip(
                (False, True), canonicaliser.read(block["text"])
            ):
                for width in widths:
                    hashes = window_hashes(tokens.template(), width).view(np.int64)
                    indices = _window_token_indices(
                        tokens, selector(tokens, hashes, width), width
                    )
                    if len(indices):
                        yield _window_batch(
                            block["row_key"], tokens, hashes, indices, is_template
                        )

    sanitized = texts.select("row_key", sanitize_utf8("text").alias("text"))
    schema = StructType(
        [sanitized.schema["row_key"], *StructType.fromDDL(WINDOW_FIELDS)]
    )
    return sanitized.mapInArrow(extract_partition, schema.toNullable())


def _window_token_indices(tokens: Tokens, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row of token indices per window, dropping windows that cross a text boundary."""
    indices = starts[:, None] + np.arange(width)
    return indices[tokens.texts[starts] == tokens.texts[indices[:, -1]]]


def _window_batch(
    keys: pa.Array,
    tokens: Tokens,
    hashes: np.ndarray,
    token_indices: np.ndarray,
    is_template: bool,
) -> pa.RecordBatch:
    starts = token_indices[:, 0]
    text_ids = tokens.texts[token_indices[:, 0]]
    text_offsets = tokens.text_bounds()
    is_slot = tokens.types[token_indices] != WORD
    slot_indices = token_indices[is_slot]
    slots = struct_array(
        position=slot_indices - text_offsets[tokens.texts[slot_indices]],
        type=tokens.types[slot_indices],
        value=tokens.values[slot_indices].view(np.int64),
    )
    slot_offsets = np.cumulative_sum(is_slot.sum(1), include_initial=True)
    return pa.record_batch(
        {
            "row_key": keys.take(text_ids),
            "window_hash": hashes[starts],
            "is_template": np.full(len(starts), is_template),
            "position": starts - text_offsets[text_ids],
            "n_tokens": np.diff(text_offsets)[text_ids],
            "n_words": tokens.word_counts()[text_ids],
            "start": tokens.starts[starts],
            "end": tokens.ends[token_indices[:, -1]],
            "width": np.full(len(starts), token_indices.shape[1], np.int32),
            "slots": pa.ListArray.from_arrays(slot_offsets, slots),
        }
    )
