import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from ledgerlake.cli import discover_jobs
from ledgerlake.session import build_session
from ledgerlake.sinks.layout import UNPARTITIONED
from ledgerlake.sinks.table import Table
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scans(monkeypatch):
    """Record the partitions left after pruning for each table scan, keyed by table name."""
    scanned_partitions = defaultdict(list)
    original_scan = Table._scan

    def record_scan(table, version, condition="true"):
        pruned_df = table._partitions(version).filter(condition)
        partitions = (
            pruned_df.select(*version.layout.partition_columns()).distinct().collect()
        )
        partition_paths = {
            "/".join(f"{k}={v}" for k, v in row.asDict().items()) for row in partitions
        }
        scanned_partitions[os.path.basename(table.path)].append(partition_paths)
        return original_scan(table, version, condition)

    monkeypatch.setattr(Table, "_scan", record_scan)
    return scanned_partitions


@pytest.fixture
def split_tables(monkeypatch):
    """Force partitioning even for tiny tables: eight buckets, or two buckets plus date ranges."""
    original_init = Table.__init__

    def force_partitioning(days=365):
        def patched_init(table, spark, path, layout=UNPARTITIONED):
            num_buckets = (2 if layout.date else 8) if layout.key else 1
            original_init(
                table,
                spark,
                path,
                replace(layout, buckets=num_buckets, days=layout.date and days),
            )

        monkeypatch.setattr(Table, "__init__", patched_init)

    force_partitioning()
    return force_partitioning


@pytest.fixture
def configure(spark):
    """Override the shared Spark session's configuration for one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def own_schemas(spark):
    """On teardown, drop the catalog schemas that a module's tests created in the shared session."""
    existing_schemas = set(spark.sql("SHOW SCHEMAS").collect())
    yield
    for (schema,) in set(spark.sql("SHOW SCHEMAS").collect()) - existing_schemas:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def job_results(spark, request):
    """Map each ``(name, tables)`` pair in the module's selected tests to a job result future.

    Query planning dominates run time on small tables, so jobs run concurrently.
    """

    def run_job(name, data_dir):
        return discover_jobs()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)
