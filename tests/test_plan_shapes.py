"""Test physical plan properties that matter at scale but are not visible in small test results."""

import re

import pytest

from ledgerlake.cli import discover_jobs
from ledgerlake.operators.prices import filter_bars_between, get_daily_closes
from ledgerlake.sinks.layout import Layout
from ledgerlake.sources.raw_tables import RawTables
from tests.builders import day


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, tiny_dir, monkeypatch):
    """Return a function that runs a job and lists its checkpoint plans, then its result plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def run_job(name):
        record_plan(discover_jobs()[name](spark, tiny_dir))
        return plans

    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: record_plan(df) or original_checkpoint(df),
    )
    return run_job


@pytest.mark.parametrize(
    ("name", "first_column"),
    [("cik_failure_report", "fact_id"), ("price_gaps", "bar_id")],
)
def test_largest_table_is_scanned_once(plans_of, name, first_column):
    scans = re.findall(
        r"FileScan parquet \[(?:fact_id|bar_id|cik)#", "".join(plans_of(name))
    )
    assert scans == [f"FileScan parquet [{first_column}#"]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to a table."""
    plans, original_write = [], Layout.write

    def record_and_write(layout, df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(layout, df, path)

    monkeypatch.setattr(Layout, "write", record_and_write)
    return plans


def test_descriptor_history_parses_each_body_once(plans_of):
    assert "".join(plans_of("screener_descriptor_history")).count("parseJson") == 1


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("period_alignment", "cik"),
        ("statement_subtotals", "cik"),
        ("return_ratios", "cik"),
        ("statement_row_order", "cik"),
        ("moving_average_signals", "symbol"),
        ("price_ranges", "symbol"),
        ("max_drawdown", "symbol"),
        ("smoothed_indicators", "symbol"),
    ],
)
def test_partial_window_group_limit_precedes_exactly_two_shuffles(
    spark, tiny_dir, plan_of, name, key
):
    plan = plan_of(discover_jobs()[name](spark, tiny_dir))
    shuffle_inputs = re.findall(rf"Exchange hashpartitioning\({key}#.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert re.search("WindowGroupLimit .* Partial", shuffle_inputs[-1])


def test_price_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of
):
    bars_df = RawTables(spark, tiny_dir)["price_bars"]
    closes_df = get_daily_closes(
        filter_bars_between(bars_df, day("1970-01-02"), day("1970-01-02"))
    )
    plan = plan_of(closes_df, "formatted")
    assert "GreaterThanOrEqual(t,86400000), LessThanOrEqual(t,172799999)" in plan
    assert (
        "struct<bar_id:bigint,symbol:string,t:bigint,c:double,fetched_at:timestamp>"
        in plan
    )


@pytest.mark.parametrize("name", ["profile_currency", "stock_screen"])
def test_response_body_is_parsed_once(spark, tiny_dir, plan_of, name):
    assert plan_of(discover_jobs()[name](spark, tiny_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "point_in_time_valuation",
        "filing_price_reaction",
        "missing_rate_repair",
        "price_gaps",
        "correlated_peers",
    ],
)
def test_temporal_joins_avoid_cartesian_products_and_single_partitions(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_micro_batch_ratios_are_never_broadcast(plans_of):
    plans = "".join(plans_of("stream_ratio_replace"))
    joins = re.findall(r"(\w+Join) \[symbol#\d+\].* LeftOuter", plans)
    assert set(joins) == {"SortMergeJoin"}


def test_bars_are_partially_aggregated_before_shuffle_by_month(plans_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    *plans, _ = plans_of("stream_monthly_prices")
    # Plans print parent operators before their children, so later steps appear first.
    assert plans and all(
        plan.index("LeftSemi") < plan.index("partial_avg") for plan in plans
    )
