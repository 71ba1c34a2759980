"""Approximate distinct counts of filers and filings per chart item, using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

# 2^14 registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def build_yearly_sketches(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct ``filers`` and ``filings`` by item and filing year."""
    return (
        facts.join(concept_map.select("concept", "item"), "concept")
        .groupBy("item", year("filed").alias("filed_year"))
        .agg(
            hll_sketch_agg("cik", SKETCH_BITS).alias("filers"),
            hll_sketch_agg("accn", SKETCH_BITS).alias("filings"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per item and year, plus an all-years rollup with a null year."""
    grouped = sketches.groupingSets(
        [["item", "filed_year"], ["item"]], "item", "filed_year"
    )
    return grouped.agg(
        hll_sketch_estimate(hll_union_agg("filers")).alias("approx_filers"),
        hll_sketch_estimate(hll_union_agg("filings")).alias("approx_filings"),
    )
