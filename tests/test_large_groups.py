"""Test code paths for groups too large for one task, using small inputs and brute-force checks."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from ledgerlake.execution import create_local_dataframe
from ledgerlake.operators import components
from ledgerlake.operators.companies import build_company_directory
from ledgerlake.operators.components import with_components
from ledgerlake.operators.correlation import (
    find_top_correlated_peers,
    assign_cohort_blocks,
)
from ledgerlake.operators.neighbours import find_nearest_neighbours
from ledgerlake.operators.prices import get_daily_closes, compute_daily_returns
from ledgerlake.sources.raw_tables import RawTables
from tests.builders import collect_row_set
from tests.comparison import assert_same_rows, compute_expected_rows


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing, which would hide partition boundary bugs on small inputs."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_correlated_peers_are_independent_of_block_size(spark, awkward_dir):
    raw_tables = RawTables(spark, awkward_dir)
    members_df = assign_cohort_blocks(
        build_company_directory(raw_tables["companies"]), block_symbols=2
    )
    peers_df = find_top_correlated_peers(
        compute_daily_returns(get_daily_closes(raw_tables["price_bars"])), members_df
    )
    assert_same_rows(
        peers_df.toArrow(), compute_expected_rows("correlated_peers", awkward_dir)
    )


def test_connected_components_handle_long_chains_and_hubs_across_partitions(spark):
    chain = [f"c{n:03d}" for n in range(200)]
    random.Random(2).shuffle(chain)
    spokes = [f"h{n:03d}" for n in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *[("hub", spoke) for spoke in spokes] * 2,
        ("self", "self"),
    ]
    nodes_df = create_local_dataframe(
        spark, [(n,) for n in (*chain, *spokes, "hub", "self", "lone")], "n string"
    )
    edges_df = create_local_dataframe(spark, edges, "a string, b string").repartition(8)
    assert collect_row_set(
        with_components(nodes_df, "n", edges_df), "n", "root", "size"
    ) == {
        *[(node, "c000", 200) for node in chain],
        *[(node, "h000", 101) for node in (*spokes, "hub")],
        ("self", "self", 1),
        ("lone", "lone", 1),
    }


@pytest.fixture
def no_broadcasts(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


def test_hub_nodes_do_not_cause_partition_skew(spark, no_broadcasts):
    spokes_df = spark.range(10, 4010)
    low_id_hub_df = spokes_df.selectExpr("id as node", "5L as root").union(
        spark.sql("SELECT 5L, 1L")
    )
    high_id_hub_df = spokes_df.selectExpr("9999L as node", "id as root")
    for joined_df in (
        components._large_star(low_id_hub_df),
        components._small_star(high_id_hub_df),
        with_components(spokes_df, "id", low_id_hub_df),
    ):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) >= 4000 > 3 * max(partition_sizes)


@pytest.mark.parametrize("size", [1, 4, 600])
def test_neighbours_match_brute_force_with_duplicates_ties_and_outliers(spark, size):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(size, 3))
    vectors[::3] = 0.5
    vectors[1::5] = vectors[1::5].round()
    vectors[7::50, 0] *= 1e6
    names = [f"p{n:03d}" for n in range(size)]
    points_df = create_local_dataframe(
        spark, zip(names, vectors.tolist()), "name string, vector array<double>"
    )
    distances = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2))
    expected = set()
    for i, row in enumerate(distances):
        neighbours = [j for j in np.argsort(row, kind="stable") if j != i][:5]
        expected |= {(names[i], rank, names[j]) for rank, j in enumerate(neighbours, 1)}
    actual_df = find_nearest_neighbours(points_df, "name", 5, cell_points=32)
    assert collect_row_set(actual_df, "name", "place", "peer") == expected
