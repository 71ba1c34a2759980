"""Helpers for running jobs: shared scratch space, checkpoints and concurrent actions."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.files import escape_glob

MAX_CONCURRENT_ACTIONS = 8
MAX_COLLECTED_ROWS = 50_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for wide data whose readers benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition if there are fewer input files than cores, to parallelize expensive decoding."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key) if 0 < len(df.inputFiles()) < num_cores else df
    )


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on the smaller side when Spark badly underestimates the other side.

    Both sides are then shuffled and sorted, which can spill to disk, and neither is broadcast.
    """
    return df.hint("merge")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters don't re-evaluate it."""
    return explode(array(value))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so that Spark can delete unused shuffle files."""
    gc.collect()
    spark._jvm.System.gc()


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect metadata such as column names, raising ``ValueError`` above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
