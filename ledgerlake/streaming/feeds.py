"""Streaming reads of raw tables, and query execution with the available-now trigger."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.execution import create_local_dataframe
from ledgerlake.files import Folder, escape_glob
from ledgerlake.sinks.layout import UNPARTITIONED, Layout
from ledgerlake.sinks.table import Table
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.raw_tables import SCHEMAS, RawTables


@dataclass(frozen=True)
class StreamSourceConfig:
    """Source directory (the raw tables' by default) and maximum files per micro-batch."""

    folder: str | None = None
    files_per_batch: int = 10_000


class StreamContext:
    """Sources, checkpoint and tables of a streaming job, which has its own warehouse schema."""

    def __init__(
        self,
        raw: RawTables,
        warehouse: Warehouse,
        job: str,
        delivery: StreamSourceConfig,
    ):
        self.raw = raw
        self._warehouse = warehouse
        self._job = job
        self._delivery = delivery

    def table(self, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return a table in the job's schema."""
        return self._warehouse.table(name, self._job, layout)

    def quarantine(self) -> Table:
        """Return the job's quarantine table for rejected input."""
        return self._warehouse.quarantine(self._job, Layout("response_id"))

    def size(self, table_name: str) -> int:
        """Return the size in bytes of all files received so far for a raw table."""
        return RawTables(self.raw.spark, self._delivery.folder or self.raw.folder).size(
            table_name
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table as a stream, picking up new files added to its directory."""
        spark = self.raw.spark
        source_dir = self._delivery.folder or self.raw.folder
        if not Folder(spark, source_dir).has(f"{table_name}.parquet"):
            raise FileNotFoundError(f"{source_dir} has no {table_name}.parquet")
        reader = spark.readStream.schema(SCHEMAS[table_name])
        # A glob pattern lets the path match a single file as well as a directory.
        pattern = f"{escape_glob(source_dir)}/{{{table_name}.parquet}}"
        return reader.option(
            "maxFilesPerTrigger", self._delivery.files_per_batch
        ).parquet(pattern)

    def drain(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], None],
        target: Table,
    ) -> DataFrame:
        """Process all micro-batches since the last commit and return the contents of ``target``."""
        self._run(
            stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        )
        if not target.exists():
            process_batch(
                create_local_dataframe(self.raw.spark, [], stream.schema.toDDL())
            )
        return target.read()

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Append each new micro-batch to a Parquet sink exactly once, and return all its rows.

        Downstream consumers can read the output directory as a streaming source.
        """
        output_dir = f"{self._warehouse.folder}/{self._job}/{name}"
        self._run(stream.writeStream.format("parquet").option("path", output_dir))
        return self.raw.spark.read.schema(stream.schema).parquet(
            escape_glob(output_dir)
        )

    def _run(self, writer: DataStreamWriter) -> None:
        checkpoint_dir = f"{self._warehouse.folder}/_streams/{self._job}/checkpoint"
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
