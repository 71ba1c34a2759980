"""Partition layouts for stored tables, sized by data volume.

A table is partitioned just finely enough to approach ``get_target_partition_bytes`` per partition:
first by date range, down to single days, and then by hash bucket of its key. A merge rewrites only
the affected partitions, so its cost scales with the size of the change rather than the table.
"""

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    unix_date,
    zeroifnull,
)

from ledgerlake.sizing import next_power_of_two, get_shuffle_partitions

PERIOD, BUCKET = "period_start", "key_bucket"

PARTITION_BYTES_SETTING = "spark.ledgerlake.partitionBytes"
DEFAULT_PARTITION_BYTES = 64 << 20


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's target partition size in bytes."""
    return int(spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES)))


@dataclass(frozen=True)
class Layout:
    """A partition spec: ``buckets`` hash buckets on ``key`` and ranges of ``days`` on ``date``.

    ``is_dealt`` is a hint from the writer that its rows are already hash-partitioned by ``key``.
    It is not persisted, and an incorrect hint only affects the number of output files.
    """

    key: str | None = None
    date: str | None = None
    buckets: int = 1
    days: int | None = None
    is_dealt: bool = field(default=False, compare=False, repr=False)

    def for_dealt_rows(self, spark: SparkSession, size_bytes: int) -> "Layout":
        """Return a bucketed layout for about ``size_bytes`` of data already partitioned by key.

        Buckets use the same hash as Spark's shuffle, so the write needs no additional shuffle.
        """
        return replace(
            self,
            buckets=next_power_of_two(size_bytes // get_target_partition_bytes(spark)),
            is_dealt=True,
        )

    def for_history(
        self, spark: SparkSession, size_bytes: int, num_days: int
    ) -> "Layout":
        """Return a layout for about ``size_bytes`` of data spanning ``num_days`` days."""
        partitions_per_day = size_bytes / get_target_partition_bytes(spark) / num_days
        if partitions_per_day * num_days <= 1:
            return self
        return replace(
            self,
            buckets=math.ceil(partitions_per_day),
            days=max(int(1 / partitions_per_day), 1),
        )

    def partition_columns(self) -> dict[str, Column]:
        """Return the partition column expressions by name; empty for an unpartitioned table."""
        date_columns = {PERIOD: self._period(self.date)} if self.days else {}
        return date_columns | (
            {BUCKET: self._bucket(self.key)} if self.buckets > 1 else {}
        )

    def holding(self, key: str) -> Column:
        """Return a filter for a single key value that also lets Spark prune the other buckets."""
        in_bucket = col(BUCKET) == self._bucket(lit(key)) if self.buckets > 1 else True
        return (col(self.key) == key) & in_bucket

    def around(
        self, keys: DataFrame, first: str | None = None, last: str | None = None
    ) -> Column:
        """Return a filter for all partitions that could contain rows matching ``keys``.

        If ``keys`` lacks the table's date column, ``first`` and ``last`` can name columns in
        ``keys`` that bound the date range.
        """
        if self.date in keys.columns:
            first = last = self.date
        bounds = {">=": first, "<=": last} if self.days else {}
        date_predicates = [
            concat(lit(f"{PERIOD} {op} '"), self._period(bound_column), lit("'"))
            for op, bound_column in bounds.items()
            if bound_column
        ]
        can_prune_buckets = self.buckets > 1 and self.key in keys.columns
        if not (date_predicates or can_prune_buckets):
            return lit(True)
        buckets = collect_set(self._bucket(self.key)) if can_prune_buckets else lit([])
        buckets_by_range = (
            keys.groupBy(concat_ws(" and ", lit("true"), *date_predicates))
            .agg(buckets)
            .collect()
        )
        predicates = (
            (
                f"{date_filter} and {BUCKET} in ({', '.join(map(str, bucket_ids))})"
                if can_prune_buckets
                else date_filter
            )
            for date_filter, bucket_ids in buckets_by_range
        )
        return expr(" or ".join(predicates) or "false")

    def fitted(self, df: DataFrame, size_bytes: int) -> "Layout":
        """Return a layout sized for ``df``, keeping this one if it is within a factor of two."""
        num_partitions = size_bytes / get_target_partition_bytes(df.sparkSession)
        buckets, days = math.ceil(num_partitions), None
        if self.date and num_partitions > 1:
            max_day_fraction = F.max("count") / F.sum("count")
            partitions_per_day = num_partitions * (
                df.groupBy(self.date).count().agg(max_day_fraction).first()[0] or 1
            )
            buckets = math.ceil(partitions_per_day)
            days = max(int(1 / partitions_per_day), 1)
        target_layout = replace(
            self, buckets=max(buckets, 1) if self.key else 1, days=days
        )
        scale_factor = (
            target_layout.buckets / self.buckets * (self.days or 1) / (days or 1)
        )
        return (
            self
            if bool(days) == bool(self.days) and 0.5 < scale_factor < 2
            else target_layout
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to ``path`` sorted by key and date, splitting large partitions across tasks."""
        columns = self.partition_columns()
        if columns:
            df = df.withColumns(columns)
            is_aligned = get_shuffle_partitions(df.sparkSession) % self.buckets == 0
            if self.days or not (self.is_dealt and is_aligned):
                df = df.hint("rebalance", *columns)
        if sort_columns := [*columns, *filter(None, (self.key, self.date))]:
            df = df.sortWithinPartitions(*sort_columns)
        df.write.parquet(path, partitionBy=list(columns))

    def _bucket(self, key: Column | str) -> Column:
        return pmod(F.hash(key), lit(self.buckets))

    def _period(self, date_column: str) -> Column:
        epoch_day = zeroifnull(unix_date(date_column))
        return date_from_unix_date(epoch_day - pmod(epoch_day, lit(self.days)))


UNPARTITIONED = Layout()
BY_SYMBOL = Layout("symbol")
BY_FILER = Layout("cik")
BY_SYMBOL_AND_DATE = Layout("symbol", "date")
BY_SYMBOL_AND_MONTH = Layout("symbol", "month_start_date")
