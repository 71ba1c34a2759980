"""Partition sizing that keeps task size bounded as the input grows.

Spark sizes tasks by compressed bytes. Financial rows are twenty times larger in memory, and a task
sorts them several times, so default-sized tasks spill repeatedly. Jobs on large inputs therefore
temporarily use smaller read and shuffle partitions. This does not affect results.
"""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.execution import materialize_as_parquet
from ledgerlake.files import Folder
from ledgerlake.sources.raw_tables import RawTables

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
INPUT_BYTES_PER_PARTITION = 4 << 20

# Inputs up to this size fit in task memory regardless of partitioning.
SMALL_INPUT_BYTES = 32 << 20

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
}
INPUT_BYTES_PER_STORE = 16 << 20

SAMPLED_FILES = 64

_lock = threading.Lock()
_active_overrides: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit partition sizes for an input of ``size`` bytes, preserving any stricter settings.

    The original settings are restored when the session's last concurrent job finishes.
    """
    if size <= SMALL_INPUT_BYTES:
        yield
        return
    with _override_settings(spark, lambda: _small_partition_settings(spark, size)):
        yield


def configure_state_store(
    spark: SparkSession, size: int
) -> AbstractContextManager[None]:
    """Configure small, off-heap state store partitions for a stream of ``size`` input bytes.

    A provider already set on the session takes precedence. Spark pins both the provider and the
    partition count when a stream first starts.
    """

    def build_settings() -> dict[str, int | str]:
        num_partitions = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
            size // INPUT_BYTES_PER_STORE,
        )
        store_settings = {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_SETTINGS.items()
        }
        return {SHUFFLE_PARTITIONS_SETTING: num_partitions, **store_settings}

    return _override_settings(spark, build_settings)


def sized_job(job: Callable) -> Callable:
    """Decorate a job so that its writes run under ``small_tasks``, sized from its raw tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs):
        with small_tasks(spark, RawTables(spark, data_dir).size()):
            return job(spark, data_dir, *args, **kwargs)

    return wrapper


def sized_report(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Like ``sized_job``, but for read-only jobs; materialize the result if the input is large."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        size = RawTables(spark, data_dir).size()
        with small_tasks(spark, size):
            report = job(spark, data_dir)
            return (
                report if size <= SMALL_INPUT_BYTES else materialize_as_parquet(report)
            )

    return wrapper


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` from a sample."""
    files = df.inputFiles()
    sample = files[:: len(files) // SAMPLED_FILES + 1]
    sample_bytes = sum(Folder(df.sparkSession, unquote(file)).size() for file in sample)
    return sample_bytes * len(files) // max(len(sample), 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def next_power_of_two(minimum: int) -> int:
    """Round ``minimum`` up to a power of two, so smaller counts always divide larger ones."""
    return 1 << max(minimum - 1, 0).bit_length()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Callable[[], dict]
) -> Iterator[None]:
    with _lock:
        originals = _original_settings.setdefault(spark, {})
        for key, value in settings().items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)
        _active_overrides[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_overrides[spark] -= 1
            if not _active_overrides[spark]:
                del _active_overrides[spark]
                _restore_settings(spark, _original_settings.pop(spark))


def _small_partition_settings(spark: SparkSession, size: int) -> dict[str, int]:
    num_partitions = next_power_of_two(
        max(get_shuffle_partitions(spark), size // INPUT_BYTES_PER_PARTITION)
    )
    limits = {
        key: min(_parse_bytes(spark.conf.get(key)), max_bytes)
        for key, max_bytes in TASK_SIZE_SETTINGS.items()
    }
    return {SHUFFLE_PARTITIONS_SETTING: num_partitions, **limits}


def _parse_bytes(setting: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
