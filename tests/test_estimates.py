"""Test sketch-based estimates against exact values."""

import math
from ledgerlake.plans.market import approx_liquidity_quantiles
from ledgerlake.plans.screener import screener_approx_quantiles
from tests.comparison import database, compute_expected_rows

COVERAGE_SQL = """
    SELECT item, year(filed), count(DISTINCT cik), count(DISTINCT accn)
    FROM filing_facts JOIN concept_map USING (concept)
    WHERE year(filed) >= ? GROUP BY item, ROLLUP (year(filed))"""


def assert_within_one_percent_in_rank(estimates, groups, quantiles):
    groups = {row[:-1]: row[-1] for row in groups}
    assert len(estimates) == len(groups) > 0
    for *key, count, low, middle, high in estimates:
        values = groups[tuple(key)]
        assert count == len(values)
        assert low <= middle <= high
        for quantile, estimate in zip(quantiles, (low, middle, high), strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count + 1), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_liquidity_quantiles(spark, large_dir):
    compute_expected_rows("daily_bars", large_dir)
    groups = database(large_dir).sql("""
        SELECT sector, date_trunc('month', date)::DATE, list_sort(list(close * volume))
        FROM daily_bars b JOIN companies c ON b.symbol = lower(c.symbol)
        WHERE close > 0 AND volume > 0 GROUP BY ALL""")
    estimates = approx_liquidity_quantiles(spark, large_dir).collect()
    assert_within_one_percent_in_rank(estimates, groups.fetchall(), (0.1, 0.5, 0.9))
