"""The warehouse directory that load jobs write to, organized as ``<schema>/<table>``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.execution import new_scratch_path, materialize_as_parquet
from ledgerlake.files import Folder
from ledgerlake.functions.text import quote_identifier
from ledgerlake.sinks.checks import require_key
from ledgerlake.sinks.layout import UNPARTITIONED, Layout
from ledgerlake.sinks.table import Table

DEFAULT_SCHEMA = "public"
QUARANTINE_SCHEMA = "quarantine"
STATE_SCHEMA = "_state"


class Warehouse:
    """A set of tables under ``folder``, which defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "warehouse")

    def table(
        self, name: str, schema: str = DEFAULT_SCHEMA, layout: Layout = UNPARTITIONED
    ) -> Table:
        """Return a handle to a table or materialized view, which need not exist yet."""
        return Table(self.spark, f"{self.folder}/{schema}/{name}", layout)

    def quarantine(self, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return a quarantine table for rejected input records."""
        return self.table(name, QUARANTINE_SCHEMA, layout)

    def state(self, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return an internal state table, which is neither published nor copied to the lake."""
        return self.table(name, STATE_SCHEMA, layout)

    def store(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        layout: Layout = UNPARTITIONED,
    ) -> DataFrame:
        """Overwrite a table and return the stored rows; any ``key`` must be unique and non-null."""
        check = partial(require_key, key=key) if key else None
        return self.table(name, layout=layout).replace(df, check)

    def store_companies(
        self,
        name: str,
        symbols: DataFrame,
        df: DataFrame,
        key: Sequence[str],
        layout: Layout,
    ) -> DataFrame:
        """Like ``store``, but replace only the rows for ``symbols`` and return the new rows."""
        df = materialize_as_parquet(df)
        require_key(df, key)
        self.table(name, layout=layout).replace_keys(symbols, df)
        return df

    def table_names(self, schema: str = DEFAULT_SCHEMA) -> list[str]:
        """List the tables in a schema that have a committed version."""
        folder_names = Folder(self.spark, f"{self.folder}/{schema}").names(
            folders_only=True
        )
        return [name for name in folder_names if self.table(name, schema).exists()]

    def register_views(self, schema: str = DEFAULT_SCHEMA) -> list[str]:
        """Register a schema's committed tables as temporary views and return their names."""
        names = self.table_names(schema)
        for name in names:
            self.table(name, schema).read().createOrReplaceTempView(
                quote_identifier(name)
            )
        return names

    def superseded_folders(self, name: str, schema: str = DEFAULT_SCHEMA) -> list[str]:
        """List partition folders not referenced by the current version, for storage cleanup."""
        table = self.table(name, schema)
        glob = Folder(self.spark, table.path).matching
        folders = {
            path for depth in (1, 2, 3) for path in glob("/".join(["*=*"] * depth))
        }
        leaf_folders = folders - {path.rpartition("/")[0] for path in folders}
        unreferenced_folders = leaf_folders.difference(table.version().folders)
        return [f"{table.path}/{folder}" for folder in sorted(unreferenced_folders)]
