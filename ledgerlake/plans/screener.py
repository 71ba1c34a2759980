"""Screener load jobs and reports."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from ledgerlake.execution import create_local_dataframe, materialize
from ledgerlake.functions.numbers import to_number
from ledgerlake.operators.benchmarks import (
    DEFAULT_SCREEN_CRITERIA,
    ScreenCriteria,
    compute_metric_benchmarks,
    screen_by_value_and_quality,
)
from ledgerlake.operators.clipping import compute_clipped_statistics
from ledgerlake.operators.companies import build_company_directory
from ledgerlake.operators.descriptor_history import (
    HISTORY_KEY,
    OPEN_END_DATE,
    build_validity_intervals,
    observations,
)
from ledgerlake.operators.field_types import (
    apply_merged_types,
    count_kinds_per_run,
    build_type_history,
)
from ledgerlake.operators.screener import (
    LONG_COLUMNS,
    current_cells,
    infer_field_columns,
    count_field_usage,
    build_long_table,
    extract_metric_values,
    with_field_names,
    get_metrics_with_profile,
    build_wide_table,
)
from ledgerlake.operators.screener_summary import (
    approximate_quartiles,
    summary_statistics,
)
from ledgerlake.plans.ingest import quarantine_bad_responses
from ledgerlake.sinks.layout import BY_SYMBOL, Layout
from ledgerlake.sinks.screener import BY_METRIC, StoredScreener
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sizing import sized_job
from ledgerlake.sources.raw_tables import RawTables
from ledgerlake.sources.responses import SCREENER_BATCHES
from ledgerlake.sources.screener_batches import (
    explode_screener_cells,
    parse_batches_preserving_numbers,
)


def load_screener_cells(raw: RawTables) -> DataFrame:
    """Load the cells from each symbol's latest screener run, with their field names."""
    cells = explode_screener_cells(SCREENER_BATCHES.classify(raw["screener_batches"]))
    return with_field_names(current_cells(cells), raw["screener_fields"])


@sized_job
def screener_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_columns: int | None = None,
    refreshable: bool = False,
) -> DataFrame:
    """Upsert screener batches into a wide table, and rebuild the long table and statistics.

    All three are built from the stored cells, which keep each symbol's latest run, so late or
    duplicate batches are safe. Every field gets a column unless ``max_columns`` is set, in which
    case cells of the least frequent fields are quarantined. With ``refreshable``, the histograms
    that ``screener_refresh`` needs are built now instead of on its first run. Returns all
    populated cells with their column position and type.
    """
    screener, batches = _open(
        RawTables(spark, data_dir), Warehouse(spark, output), max_columns
    )
    populated_cells = screener.load(explode_screener_cells(batches))
    if refreshable:
        screener.aggregate()
    numeric_value = to_number(col("text"))
    return populated_cells.select(
        "symbol",
        col("field_name").alias("column_name"),
        "column_no",
        "column_type",
        numeric_value.alias("number_value"),
        when(numeric_value.isNull(), col("text")).alias("text_value"),
    )


@sized_job
def screener_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Incrementally apply a new screener run to the stored tables and statistics.

    Stored values for the run's symbols are replaced unless they come from a later run. Rows for
    other symbols are unchanged, so run a full load after changing the fields or the company
    directory. If ``output`` has no screener, all runs except the latest are loaded first. Returns
    every statistics group present before or after the refresh, with the ``action`` taken on it and
    its ``old_median``.
    """
    screener, batches = _open(
        RawTables(spark, data_dir), Warehouse(spark, output), max_columns
    )
    if not screener.exists():
        is_latest = col("run_date") == batches.agg(F.max("run_date")).first()[0]
        screener.load(explode_screener_cells(batches.filter(~is_latest)))
        batches = batches.filter(is_latest)
    return screener.refresh(explode_screener_cells(batches))


def screener_schema_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each screener field's type per run, and report new fields and widened types.

    Also stores the current screener as ``screener_typed``, a wide table whose column types are
    merged across all runs, with date fields cast to dates.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    fields = raw["screener_fields"]
    cells = materialize(
        with_field_names(
            explode_screener_cells(_load_validated_batches(raw, warehouse)), fields
        )
    )
    type_history = warehouse.store(
        "screener_schema_drift", build_type_history(count_kinds_per_run(cells))
    )
    latest_cells = materialize(current_cells(cells))
    columns = apply_merged_types(
        infer_field_columns(count_field_usage(latest_cells), fields), type_history
    )
    warehouse.store(
        "screener_typed", build_wide_table(latest_cells, columns), layout=BY_SYMBOL
    )
    return type_history


def screener_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the current screener in long format: one row per company and metric, with dimensions.

    The stored table also includes the descriptor fields as text columns.
    """
    raw = RawTables(spark, data_dir)
    cells = materialize(load_screener_cells(raw))
    metrics = build_long_table(
        cells, build_company_directory(raw["companies"]), raw["screener_fields"]
    )
    stored_df = Warehouse(spark, output).store(
        "screener_long", metrics, layout=BY_SYMBOL
    )
    return stored_df.select(*LONG_COLUMNS)


def screener_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store summary statistics of every metric over 33 combinations of company dimensions."""
    statistics = summary_statistics(
        materialize(_load_metrics_with_profile(RawTables(spark, data_dir)))
    )
    return Warehouse(spark, output).store(
        "screener_statistics", statistics, layout=BY_METRIC
    )


def screener_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every metric for the market, each sector and each industry."""
    return approximate_quartiles(_load_metrics_with_profile(RawTables(spark, data_dir)))


def screener_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each company's metrics against its sector and industry."""
    raw = RawTables(spark, data_dir)
    return compute_metric_benchmarks(
        _load_metrics_with_profile(raw), raw["companies"].count()
    )


def screener_clipped_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust sector benchmarks by removing all outliers."""
    metrics = _load_metrics_with_profile(RawTables(spark, data_dir))
    return compute_clipped_statistics(
        metrics, ["sector", "screener_metric"], "metric_value"
    )


def stock_screen(
    spark: SparkSession,
    data_dir: str,
    criteria: ScreenCriteria = DEFAULT_SCREEN_CRITERIA,
) -> DataFrame:
    """List each sector's top ten profitable companies with low valuations and modest debt."""
    raw = RawTables(spark, data_dir)
    metrics = extract_metric_values(load_screener_cells(raw))
    companies = build_company_directory(raw["companies"])
    return screen_by_value_and_quality(metrics, companies, companies.count(), criteria)


def screener_descriptor_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime.date = datetime.date.min,
) -> DataFrame:
    """Merge screener runs into the SCD Type 2 history of company descriptors.

    Returns one row per validity interval in which a descriptor's value was unchanged. Late or
    duplicate runs are safe, and only intervals ending on or after the earliest incoming run are
    rebuilt. Runs before ``since`` are skipped to avoid reprocessing those already in the history.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    observations_table = warehouse.table(
        "descriptor_observations", layout=Layout("symbol", "run_date")
    )
    history_table = warehouse.table(
        "descriptor_history", layout=Layout("symbol", "valid_to")
    )
    batches = raw["screener_batches"].filter(col("run_date") >= since.isoformat())
    cells = with_field_names(
        explode_screener_cells(parse_batches_preserving_numbers(batches)),
        raw["screener_fields"],
    )
    new_observations = materialize(observations(cells.filter("is_descriptor")))
    observations_table.merge(new_observations, observations)

    (start_date,) = new_observations.agg(F.min("run_date")).first()
    if not history_table.exists():
        history_table.replace(build_validity_intervals(observations_table.read()))
    elif start_date:
        date_range = create_local_dataframe(spark, [(start_date,)], "start date")
        recent_observations = observations_table.read_around(
            date_range, first="start"
        ).filter(col("run_date") >= start_date)
        affected_intervals = history_table.read_around(
            date_range, first="start"
        ).filter(col("valid_to") >= start_date)
        rebuilt_intervals = materialize(
            build_validity_intervals(
                recent_observations,
                affected_intervals.filter(col("valid_from") < start_date),
            )
        )
        history_table.replace_keys(
            affected_intervals.select(*HISTORY_KEY, "valid_to"), rebuilt_intervals
        )
    return history_table.read().withColumn(
        "valid_to", nullif("valid_to", lit(OPEN_END_DATE))
    )


def _load_validated_batches(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    batches = SCREENER_BATCHES.classify(raw["screener_batches"])
    return quarantine_bad_responses(batches, warehouse, "screener_batches")


def _open(
    raw: RawTables, warehouse: Warehouse, max_columns: int | None
) -> tuple[StoredScreener, DataFrame]:
    """Return the stored screener and the input batches, quarantining malformed batches."""
    companies = build_company_directory(raw["companies"])
    fields = raw["screener_fields"]
    screener = StoredScreener(warehouse, companies, fields, max_columns)
    return screener, _load_validated_batches(raw, warehouse)


def _load_metrics_with_profile(raw: RawTables) -> DataFrame:
    return get_metrics_with_profile(
        load_screener_cells(raw), build_company_directory(raw["companies"])
    )
