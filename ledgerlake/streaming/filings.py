"""Incremental table updates from a stream of filing facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    expr,
    isnull,
    shiftright,
    trunc,
    upper,
    when,
)

from ledgerlake.execution import materialize
from ledgerlake.functions.accounting import is_accepted_form, is_amendment
from ledgerlake.operators.filings import best_facts, map_facts_to_items
from ledgerlake.sinks.table import Table

WEEK_KEY = ("week_start", "form_group")
SEEN_FACTS_KEY = (*WEEK_KEY, "cik", "accn", "id_block")


def merge_best_facts(batch: DataFrame, concept_map: DataFrame, target: Table) -> None:
    """Merge a batch into ``target``, keeping the top-ranked fact per filer, item and period end."""
    incoming = best_facts(map_facts_to_items(batch, concept_map)).select(
        "cik",
        "item",
        "end_date",
        "fact_id",
        "val",
        upper("unit_code").alias("currency"),
        "fy",
        "fp",
        "form",
        "filed",
    )
    target.merge(materialize(incoming), best_facts)


def update_weekly_activity(
    batch: DataFrame, concept_map: DataFrame, seen_facts: Table, weekly_activity: Table
) -> None:
    """Record a batch's fact ids and recompute the counts for the affected weeks.

    Exact counts need every fact id ever seen. ``seen_facts`` stores them as bitmaps, one row per
    filing and block of 64 ids, which is much smaller than the facts and deduplicates repeated ids.
    """
    form = col("form")
    id_mask = expr("shiftleft(1L, int(fact_id & 63))")
    accepted_group = when(is_amendment(form), "amended").otherwise("original")
    fact_bitmaps = batch.join(concept_map, "concept", "left").select(
        trunc("filed", "week").alias("week_start"),
        when(is_accepted_form(form), accepted_group)
        .otherwise("other")
        .alias("form_group"),
        "cik",
        "accn",
        shiftright("fact_id", 6).alias("id_block"),
        id_mask.alias("ids"),
        when(isnull("item"), 0).otherwise(id_mask).alias("mapped_ids"),
    )
    incoming = materialize(_combine_bitmaps(fact_bitmaps))
    seen_facts.merge(incoming, _combine_bitmaps)
    affected_weeks = incoming.select(*WEEK_KEY).distinct()
    counts = (
        seen_facts.read_around(affected_weeks)
        .join(affected_weeks, list(WEEK_KEY), "left_semi")
        .groupBy(*WEEK_KEY)
        .agg(
            F.sum(bit_count("ids")).alias("facts"),
            F.sum(bit_count("mapped_ids")).alias("mapped_facts"),
            count_distinct("accn").alias("filings"),
            count_distinct("cik").alias("filers"),
        )
    )
    weekly_activity.upsert(materialize(counts), WEEK_KEY)


def _combine_bitmaps(rows: DataFrame) -> DataFrame:
    bitmaps = [bit_or(name).alias(name) for name in ("ids", "mapped_ids")]
    return rows.groupBy(*SEEN_FACTS_KEY).agg(*bitmaps)
