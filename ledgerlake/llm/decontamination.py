"""Detect benchmark items in documents, even if their numbers, names and units were changed.

Both sides are split into token windows, once verbatim and once as templates, and joined on the
window hashes. Matches with the same offset between document and item form an alignment. An
alignment counts only if its slots are consistent: a value that the item repeats must be replaced by
the same value each time, and distinct names must stay distinct.

A bounded-size Bloom filter prunes windows absent from the benchmark before the join. It has no
false negatives, and the benchmark itself is not collected to the driver.

Duplicate items are joined once, as an equivalence class. Boilerplate, such as an instruction shared
by many items, would still pair every document containing it with all of those items. It is not a
leak by itself, so it is matched only in documents that contain another window of the same item.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zip_with,
)

from ledgerlake.execution import materialize, hint_sort_merge_join
from ledgerlake.llm.benchmark_index import WINDOW_KEY, BenchmarkIndex, window_positions
from ledgerlake.llm.question_templates import NAME
from ledgerlake.llm.rows import row_key, anti_join_keys
from ledgerlake.operators.skew import salted_join, compute_salt, salt_bitmap_agg

# Broadcast the benchmark windows up to this total token count; above it, use a salted join.
MAX_BROADCAST_TOKENS = 1_000_000


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    A document matches if one alignment covers ``min_tokens`` consecutive item tokens, or if all its
    alignments together cover ``min_coverage`` of the item. In scripts without spaces each character
    is a token, and the required run is proportionally longer. An item shorter than ``window`` forms
    a single window.

    A match must cover ``min_words`` tokens outside slots. An item with fewer tokens in total only
    matches verbatim, and must span whole sentences or lines. A match must also cover ``min_words``
    tokens outside boilerplate: windows that occur more than ``stock_uses`` times in the
    deduplicated benchmark. If the item has fewer such tokens, all must match; if it has none, the
    whole item must match.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.9
    stock_uses: int = 8


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Find items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns one row per document and item: ``doc_id``, ``item_id``, the ``coverage`` of the item,
    whether it was ``reparameterised``, and the 0-based ``start`` and exclusive ``end`` code point
    offsets spanning the matches. On both sides, rows with the same id and text count once, a null
    id is reported as null, and null or empty texts match nothing.
    """
    index = BenchmarkIndex(benchmark, config.window, config.stock_uses)
    is_template = col("item_key.is_template")
    same_wording = expr("item_key.wording = wording")
    is_member = expr("item_key.pattern = pattern") & (is_template | same_wording)
    leak = _leak_struct(col("item"), col("reparameterised") | ~same_wording)
    return (
        _find_class_leaks(docs, index, config)
        .join(hint_sort_merge_join(index.members.drop("text")), is_member)
        .groupBy("row_key", "item")
        .agg(max_by(leak, struct("coverage", ~is_template)).alias("leak"))
        .select("row_key.doc_id", "leak.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top leak for each row of ``docs``.

    The top leak is the ``find_benchmark_leaks`` result with the highest coverage; ties prefer a
    verbatim match, then the smallest item id. For a clean document the leak columns are null,
    except coverage, which is zero. Duplicate items are counted without being enumerated.
    """
    leaks = _find_class_leaks(
        docs, BenchmarkIndex(benchmark, config.window, config.stock_uses), config
    )
    is_template, size, item = (
        col(f"item_key.{f}") for f in ("is_template", "size", "item")
    )
    leak = _leak_struct(item, col("reparameterised")).alias("leak")
    sort_key = struct(-col("coverage"), is_template, item, leak)
    # A template class already includes the verbatim classes of its items.
    member_count = coalesce(F.max(when(is_template, size)), F.sum(size))
    leaks_by_doc = (
        leaks.groupBy("row_key", "item_key.pattern")
        .agg(member_count.alias("members"), F.min(sort_key).alias("best"))
        .groupBy("row_key")
        .agg(F.sum("members").alias("n_items"), F.min("best")["leak"].alias("leak"))
    )
    return (
        docs.select(row_key())
        .join(leaks_by_doc, "row_key", "left")
        .select(
            "row_key.doc_id",
            isnotnull("leak").alias("contaminated"),
            "n_items",
            "leak.*",
        )
        .fillna({"n_items": 0, "coverage": 0.0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop documents containing a benchmark item, keeping all columns and duplicate clean rows."""
    leaks = _find_class_leaks(
        docs, BenchmarkIndex(benchmark, config.window, config.stock_uses), config
    )
    return anti_join_keys(docs, leaks.select("row_key").distinct())


def _leak_struct(item: Column, is_changed: Column) -> Column:
    fields = (
        item["doc_id"].alias("item_id"),
        "coverage",
        is_changed.alias("reparameterised"),
    )
    return struct(*fields, "start", "end")


def _find_class_leaks(
    docs: DataFrame, index: BenchmarkIndex, config: LeakConfig
) -> DataFrame:
    """Return one row per document (``row_key``) and item class (``item_key``) found in it."""
    alignments = _aggregate_alignments(_match_windows(docs, index, config)).filter(
        _slot_consistency(col("bindings")) >= config.min_consistency
    )
    is_changed = exists("bindings", lambda slot: slot.original != slot.found)
    has_run = _has_contiguous_match(config) & (
        F.size("covered") - F.size("bindings") >= config.min_words
    )
    non_slot_positions = array_except("covered", "bindings.position")
    match_stats = alignments.groupBy("row_key", "item_key", "n_tokens", "n_own").agg(
        (F.size(_union_arrays(col("covered"))) / col("n_tokens")).alias("coverage"),
        F.size(_union_arrays(non_slot_positions)).alias("words_covered"),
        F.size(_union_arrays(col("own"))).alias("own_covered"),
        bool_or(has_run).alias("has_run"),
        bool_or(is_changed).alias("reparameterised"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    is_full_match = col("coverage") == 1
    is_verbatim = ~col("item_key.is_template")
    min_distinctive_tokens = greatest(least("n_own", lit(config.min_words)), lit(1))
    is_partial_match = (
        (col("has_run") | (col("coverage") >= config.min_coverage))
        & (col("own_covered") >= min_distinctive_tokens)
        & (is_verbatim | col("reparameterised"))
    )
    is_specific = is_verbatim | (col("words_covered") >= config.min_words)
    return match_stats.filter(is_specific & (is_full_match | is_partial_match))


def _match_windows(
    docs: DataFrame, index: BenchmarkIndex, config: LeakConfig
) -> DataFrame:
    """Return matching window pairs that may be part of a leak, as ``doc`` and ``item`` structs."""
    broadcast = index.count * config.window <= MAX_BROADCAST_TOKENS
    items = _nest_windows(index.windows, "item")
    probes = _nest_windows(index.probes(docs, config.min_words), "doc")
    probes = probes.select("*", compute_salt("doc_key", "doc.position"))
    if not index.has_stock:
        return _join_index(probes, items, WINDOW_KEY, broadcast)

    probes = materialize(probes)
    is_seed = col("item.is_seed")
    seed_matches = materialize(
        _join_index(probes, items.filter(is_seed), WINDOW_KEY, broadcast)
    )
    candidates = seed_matches.select(
        "doc_key", "item_key", compute_salt("doc_key")
    ).distinct()
    non_seeds = _join_index(candidates, items.filter(~is_seed), ["item_key"], broadcast)
    extensions = probes.join(
        hint_sort_merge_join(non_seeds.drop("lane")), [*WINDOW_KEY, "doc_key"]
    )
    return seed_matches.unionByName(extensions)


def _nest_windows(windows: DataFrame, side: str) -> DataFrame:
    side_key = col("row_key").alias(f"{side}_key")
    return windows.select(*WINDOW_KEY, side_key, struct("*").alias(side))


def _join_index(
    df: DataFrame, index: DataFrame, key: Sequence[str], broadcast: bool
) -> DataFrame:
    """Join ``df``, which has a ``lane`` salt column, to the benchmark windows on ``key``."""
    if broadcast:
        return df.join(F.broadcast(index), list(key))
    df = materialize(df)
    probed = hint_sort_merge_join(index).join(
        df.groupBy(*key).agg(salt_bitmap_agg()), list(key)
    )
    return salted_join(df, hint_sort_merge_join(probed), key).filter(isnotnull("item"))


def _union_arrays(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _has_contiguous_match(config: LeakConfig) -> Column:
    offset = (
        F.round(config.min_tokens * col("n_tokens") / col("n_words")).cast("int") - 1
    )
    run_starts = F.filter(
        "covered", lambda pos, i: get("covered", i + offset) == pos + offset
    )
    return F.size(run_starts) > 0


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Group distinct matches by offset; each group is bounded by the item's window count."""

    def bind_slot(original: Column, found: Column) -> Column:
        values = original.value.alias("original"), found.value.alias("found")
        return struct(
            original.position.alias("position"), original.type.alias("type"), *values
        )

    return matches.groupBy(
        col("doc_key").alias("row_key"),
        "item_key",
        *(col(f"item.{name}").alias(name) for name in ("n_tokens", "n_words", "n_own")),
        (col("doc.position") - col("item.position")).alias("shift"),
    ).agg(
        _union_arrays(window_positions("item.position")).alias("covered"),
        _union_arrays(col("item.own")).alias("own"),
        _union_arrays(zip_with("item.slots", "doc.slots", bind_slot)).alias("bindings"),
        F.min("doc.start").alias("start"),
        F.max("doc.end").alias("end"),
    )


def _slot_consistency(bindings: Column) -> Column:
    """Return the fraction of slots that conflict with no earlier slot, or 1 if there are none."""

    def has_conflict(slot: Column, earlier: Column) -> Column:
        was_equal = slot.original == earlier.original
        is_equal = slot.found == earlier.found
        is_inconsistent = (was_equal & ~is_equal) | (
            (slot.type == NAME) & is_equal & ~was_equal
        )
        return (
            (earlier.position < slot.position)
            & (earlier.type == slot.type)
            & is_inconsistent
        )

    conflicts = F.filter(
        bindings, lambda slot: exists(bindings, lambda e: has_conflict(slot, e))
    )
    return 1 - F.size(conflicts) / greatest(F.size(bindings), lit(1))
