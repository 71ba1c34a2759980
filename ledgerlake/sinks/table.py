"""Partitioned Parquet tables with atomic overwrites and merges.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write
goes to a new folder and is committed by a small numbered manifest that lists the active folders.
An interrupted write leaves the previous version current. No files are deleted, and a table supports
only one writer at a time. Reads use ordinary partition filters, so Spark can prune partitions.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, isnull, lit, zeroifnull
from pyspark.sql.types import DateType, IntegerType, StringType, StructType

from ledgerlake.files import Folder, escape_glob
from ledgerlake.operators.selection import anti_join_null_safe
from ledgerlake.sinks.layout import (
    BUCKET,
    PERIOD,
    UNPARTITIONED,
    Layout,
    get_target_partition_bytes,
)

WRITE_ID = "write_id"
PARTITION_FIELDS = (
    StructType()
    .add(WRITE_ID, StringType())
    .add(PERIOD, DateType())
    .add(BUCKET, IntegerType())
)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, with partition paths relative to the table root."""

    schema: StructType
    layout: Layout
    folders: list[str]


class Table:
    """A table stored under ``path``, partitioned according to ``layout`` once it is large enough.

    Merges evaluate their inputs more than once, so materialize expensive DataFrames first.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = UNPARTITIONED):
        self.spark = spark
        self.path = path
        self._layout = layout
        self._versions = Folder(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.writes() > 0

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._versions.count_numbered(_version_filename)

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        if not (number := self.writes()):
            raise FileNotFoundError(f"no finished table at {self.path}")
        manifest = json.loads(self._versions.read_text(_version_filename(number)))
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(schema, Layout(**manifest["layout"]), manifest["folders"])

    def size(self, version: TableVersion | None = None) -> int:
        """Return the size in bytes of ``version``, defaulting to the current version."""
        files = self.spark.read.load(
            self._paths(version or self.version()), "binaryFile"
        )
        return files.agg(zeroifnull(F.sum("length"))).first()[0]

    def read(self) -> DataFrame:
        """Read all rows of the current version."""
        return self._scan(self.version())

    def read_company(self, symbol: str) -> DataFrame:
        """Read one company's rows from a table whose layout is keyed by symbol."""
        version = self.version()
        return self._scan(version, version.layout.holding(symbol.lower()))

    def read_around(
        self, keys: DataFrame, first: str | None = None, last: str | None = None
    ) -> DataFrame:
        """Read the partitions that could contain rows matching ``keys``; see ``Layout.around``."""
        version = self.version()
        return self._scan(version, version.layout.around(keys, first, last))

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``check`` validates the written rows before the commit; if it raises, the table is unchanged.
        """
        layout = self.version().layout if self.exists() else self._layout
        if (layout.key, layout.date) != (self._layout.key, self._layout.date):
            layout = self._layout
        version = self._sized(self._write(df, layout))
        written_df = self._scan(version)
        if check:
            check(written_df)
        self._publish(version)
        return written_df

    def merge(
        self, incoming_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union incoming and existing rows, then apply ``resolve`` to reconcile them per key."""
        self._rewrite(
            lambda existing_df: resolve(existing_df.unionByName(incoming_df)),
            incoming_df,
        )

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Atomically delete the rows matching ``keys`` and insert ``df``."""
        self._rewrite(
            lambda existing_df: df.unionByName(self._without(existing_df, keys)),
            df,
            keys,
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` on ``key``, which must include the layout's key and date columns."""
        self._rewrite(
            lambda existing_df: df.unionByName(
                anti_join_null_safe(existing_df, df[list(key)])
            ),
            df,
        )

    def _without(self, existing_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Drop rows matching ``keys``, as ``anti_join_null_safe`` does.

        Pre-partitioned rows use a plain anti join where possible, since a null-safe join would
        reshuffle them.
        """
        key = self._layout.key
        if (
            self._layout.is_dealt
            and keys.columns == [key]
            and keys.filter(isnull(key)).isEmpty()
        ):
            return existing_df.join(keys, key, "left_anti")
        return anti_join_null_safe(existing_df, keys)

    def _rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        df: DataFrame,
        *keys: DataFrame,
    ) -> None:
        if not self.exists():
            self.replace(transform(df.limit(0)))
            return
        old_version, retained_folders = self.version(), []
        is_affected = reduce(or_, map(old_version.layout.around, (df, *keys)))
        if columns := _partition_columns(old_version.layout):
            folder = concat_ws("/", *(concat(lit(f"{c}="), c) for c in columns))
            affected_folders = (
                self._partitions(old_version)
                .filter(is_affected)
                .select(folder)
                .distinct()
                .collect()
            )
            retained_folders = set(old_version.folders).difference(
                folder for (folder,) in affected_folders
            )
        staged_version = self._write(
            transform(self._scan(old_version, is_affected)), old_version.layout
        )
        self._publish(self._sized(staged_version, retained_folders))

    def _write(self, df: DataFrame, layout: Layout) -> TableVersion:
        write_folder = f"{WRITE_ID}={uuid.uuid4().hex}"
        replace(layout, is_dealt=self._layout.is_dealt).write(
            df, f"{self.path}/{write_folder}"
        )
        pattern = "/".join(
            [write_folder, *(f"{column}=*" for column in layout.partition_columns())]
        )
        return TableVersion(
            df.schema, layout, Folder(self.spark, self.path).matching(pattern)
        )

    def _sized(
        self,
        staged_version: TableVersion,
        retained_folders: Collection[str] | None = None,
    ) -> TableVersion:
        """Combine staged and retained partitions, repartitioning if the layout no longer fits.

        A merge repartitions only after the table has doubled, so the amortized cost is constant.
        """
        full_version = TableVersion(
            staged_version.schema,
            staged_version.layout,
            sorted([*(retained_folders or ()), *staged_version.folders]),
        )
        if not staged_version.folders or full_version.layout == UNPARTITIONED:
            return full_version
        staged_bytes = Folder(
            self.spark, f"{self.path}/{staged_version.folders[0].split('/')[0]}"
        ).size()
        is_oversized = staged_bytes / len(
            staged_version.folders
        ) > 2 * get_target_partition_bytes(self.spark)
        if is_oversized or (
            retained_folders is None and full_version.layout != self._layout
        ):
            layout = full_version.layout.fitted(
                self._scan(full_version), self.size(full_version)
            )
            return (
                full_version
                if layout == full_version.layout
                else self._write(self._scan(full_version), layout)
            )
        return full_version

    def _scan(
        self, version: TableVersion, condition: Column | str = "true"
    ) -> DataFrame:
        return (
            self._partitions(version)
            .filter(condition)
            .drop(*_partition_columns(version.layout))
        )

    def _partitions(self, version: TableVersion) -> DataFrame:
        """Read all rows of ``version``, including the partition columns."""
        partition_fields = [
            PARTITION_FIELDS[column] for column in _partition_columns(version.layout)
        ]
        reader = self.spark.read.schema(
            StructType([*version.schema, *partition_fields])
        )
        options = {"basePath": self.path} if partition_fields else {}
        return reader.options(**options).parquet(*self._paths(version))

    def _paths(self, version: TableVersion) -> list[str]:
        return [escape_glob(f"{self.path}/{folder}") for folder in version.folders]

    def _publish(self, version: TableVersion) -> None:
        schema = version.schema.jsonValue()
        layout = asdict(version.layout)
        del layout["is_dealt"]
        manifest = {"schema": schema, "layout": layout, "folders": version.folders}
        self._versions.create_text(
            _version_filename(self.writes() + 1), json.dumps(manifest)
        )


def _partition_columns(layout: Layout) -> list[str]:
    columns = list(layout.partition_columns())
    return columns and [WRITE_ID, *columns]


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"
