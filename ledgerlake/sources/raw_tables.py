"""The raw input tables and their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.files import Folder
from ledgerlake.operators.selection import first_per_key

SCHEMAS = {
    "companies": """
        symbol string, company_name string, sector string, industry string,
        market_cap_group string, country string, exchange_name string, analyst_rating string,
        ma50_vs_200d string, tag_text string, cik_raw string""",
    "filing_facts": """
        fact_id bigint, cik string, taxonomy string, concept string, unit_code string,
        start_date date, end_date date, val double, accn string, fy int, fp string, form string,
        filed date""",
    "filing_docs": "fetch_id bigint, cik string, fetched_at timestamp, body string",
    "company_pages": """
        page_id bigint, symbol string, page_kind string, page_span string, fetched_at timestamp,
        body string""",
    "price_bars": """
        bar_id bigint, symbol string, t bigint, o double, h double, l double, c double, v double,
        fetched_at timestamp""",
    "price_pages": "page_id bigint, symbol string, fetched_at timestamp, body string",
    "screener_batches": """
        batch_id bigint, run_date date, batch_no int, fetched_at timestamp, body string""",
    "fx_observations": """
        obs_id bigint, currency_code string, frequency string, obs_date date, obs_value string,
        is_inverted boolean""",
    "concept_map": """
        entry_no bigint, concept string, item string, statement_type string, sort_order_item int,
        calc_role string""",
    "item_aliases": "entry_no bigint, alias_name string, standard_name string",
    "metric_tree": """
        entry_no bigint, metric_name string, parent_name string, metric_order int,
        is_ratio boolean""",
    "screener_fields": "field_key string, field_name string, is_descriptor boolean, field_rank int",
}

# Maps the price vendor's field names to output column names.
BAR_FIELDS = {"o": "open", "h": "high", "l": "low", "c": "close", "v": "volume"}


@dataclass(frozen=True)
class RawTables:
    """A directory of raw tables, each stored as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def size(self, *names: str) -> int:
        """Return the total bytes of the given tables (all by default), skipping missing ones."""
        folder = Folder(self.spark, str(self.folder))
        existing_tables = [
            name for name in names or SCHEMAS if folder.has(f"{name}.parquet")
        ]
        return sum(
            Folder(self.spark, self.path(name)).size() for name in existing_tables
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema; columns missing from its files are null."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def add_new(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str]
    ) -> None:
        """Append rows with ids not yet in the table, keeping the first per id by ``order_by``."""
        id_column, *other_columns = StructType.fromDDL(SCHEMAS[name]).names
        if Folder(self.spark, self.folder).has(f"{name}.parquet"):
            df = df.join(self[name].select(id_column), id_column, "left_anti")
        new_rows = first_per_key(df, [id_column], order_by).select(
            id_column, *other_columns
        )
        new_rows.write.parquet(self.path(name), "append")
