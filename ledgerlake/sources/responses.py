"""Validation of fetched response bodies, which may be empty, truncated, HTML or error payloads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from ledgerlake.execution import evaluate_once, repartition_across_cores
from ledgerlake.functions.json_text import number_keys
from ledgerlake.operators.selection import latest_per_key

READABLE = "readable"

# Cast types that accept any JSON object or array without copying its contents.
ANY_OBJECT = "map<string,boolean>"
ANY_LIST = "array<boolean>"

# Spark's parser ignores content after the first JSON value. To detect it, the body is wrapped in an
# array with this sentinel, and is a single value only if the sentinel parses as the second element.
END_MARKER = "end of response body"


@dataclass(frozen=True)
class ResponseFormat:
    """Describes a response table and the root JSON field a body must contain to be readable.

    ``prepare`` optionally preprocesses a body before it is parsed.
    """

    table: str
    id_column: str
    root_path: str
    root_shape: str
    prepare: Callable[[Column], Column] | None = None

    def classify(self, responses: DataFrame) -> DataFrame:
        """Add the parsed ``document`` and a ``status``: missing, malformed, no_data or readable."""
        body = col("body")
        json_text = self.prepare(body) if self.prepare else body
        parsed = try_parse_json(concat(lit("["), json_text, lit(f',"{END_MARKER}"]')))
        is_single_value = try_variant_get("document", "$[1]", "string").eqNullSafe(
            END_MARKER
        )
        status = (
            when(body.isNull() | (body == ""), "missing")
            .when(
                ~(is_single_value & btrim(body, lit(" \t\r\n")).startswith("{")),
                "malformed",
            )
            .when(self.root(self.root_shape).isNull(), "no_data")
            .otherwise(READABLE)
        )
        return (
            repartition_across_cores(responses)
            .withColumns(
                {"source_table": lit(self.table), "response_id": col(self.id_column)}
            )
            .withColumn("document", evaluate_once(parsed))
            .withColumn("status", evaluate_once(status))
        )

    def latest(self, responses: DataFrame, key: Sequence[str]) -> DataFrame:
        """Classify responses; keep the latest readable one per ``key`` and deduplicated rejects."""
        is_rejected = col("status") != READABLE
        classified = self.classify(responses).withColumns(
            {
                "bad_id": when(is_rejected, col("response_id")),
                "body": when(is_rejected, col("body")),
            }
        )
        return repartition_across_cores(
            latest_per_key(classified, [*key, "bad_id"], "response_id").drop("bad_id"),
            *key,
        )

    def root(self, schema: str) -> Column:
        """Cast the root field of ``document`` to ``schema``; mismatched values become null."""
        return try_variant_get("document", f"$[0].{self.root_path}", schema)

    def verdicts(self, responses: DataFrame) -> DataFrame:
        """Return one row per response id with its status, delivery count and body (if rejected)."""
        status = col("status")
        return (
            self.classify(responses)
            .groupBy(
                "source_table",
                "response_id",
                status,
                coalesce(length("body"), lit(0)).alias("body_length"),
                when(status != READABLE, col("body")).alias("body"),
            )
            .agg(count("*").alias("deliveries"))
        )


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the rejected responses, deduplicated and projected to the quarantine schema."""
    rejected = classified.filter(col("status") != READABLE)
    return rejected.select("source_table", "response_id", "status", "body").distinct()


def filter_readable(classified: DataFrame) -> DataFrame:
    """Return the responses classified as readable."""
    return classified.filter(col("status") == READABLE)


FILING_DOCS = ResponseFormat(
    "filing_docs",
    "fetch_id",
    "facts",
    ANY_OBJECT,
    partial(number_keys, fixed=("facts", "units")),
)
COMPANY_PAGES = ResponseFormat("company_pages", "page_id", "nodes", ANY_LIST)
PRICE_PAGES = ResponseFormat("price_pages", "page_id", "results", ANY_LIST)
SCREENER_BATCHES = ResponseFormat(
    "screener_batches", "batch_id", "data.data", ANY_OBJECT
)

RESPONSE_FORMATS = (FILING_DOCS, COMPANY_PAGES, PRICE_PAGES, SCREENER_BATCHES)
