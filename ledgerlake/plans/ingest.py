"""Ingestion jobs that parse fetched responses and quarantine the unreadable ones."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lower,
    octet_length,
    sha2,
)

from ledgerlake.execution import materialize, run_concurrently, materialize_as_parquet
from ledgerlake.files import Folder
from ledgerlake.sinks.layout import Layout
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.company_pages import (
    latest_profiles,
    latest_ratio_pages,
    latest_statement_pages,
    extract_ratio_figures,
    extract_reporting_currencies,
    extract_statement_figures,
)
from ledgerlake.sources.filing_documents import document_facts, latest_documents
from ledgerlake.sources.price_pages import distinct_price_pages, page_bars
from ledgerlake.sources.raw_tables import RawTables
from ledgerlake.sources.response_files import CORRUPT, MISNAMED, read_response_files
from ledgerlake.sources.responses import (
    READABLE,
    RESPONSE_FORMATS,
    ResponseFormat,
    filter_rejected,
)


def quarantine_bad_responses(
    responses: DataFrame, warehouse: Warehouse | None, name: str
) -> DataFrame:
    """Upsert responses classified as rejected into a quarantine table, if a warehouse is given.

    Rows quarantined by earlier runs are retained. All responses are returned for decoding. They are
    materialized before quarantining so that they are not parsed twice.
    """
    if warehouse is None:
        return responses
    parsed_df = materialize(responses)
    warehouse.quarantine(name, Layout("response_id")).upsert(
        filter_rejected(parsed_df), ["response_id"]
    )
    return parsed_df


def response_files_ingest(
    spark: SparkSession, responses: str, output: str | None = None
) -> DataFrame:
    """Ingest a directory of fetched response files into the raw tables used by downstream jobs.

    See ``sources.response_files`` for the directory layout. Only responses with new IDs are added
    to the tables in ``output``, so ingestion is idempotent. Unreadable files are quarantined, and
    corrupt or misnamed files are also excluded from the raw tables. The result has one row per
    file.
    """
    if not Folder(spark, responses).has("."):
        raise FileNotFoundError(f"there is no folder {responses}")
    warehouse = Warehouse(spark, output)
    raw_tables = RawTables(spark, warehouse.folder)

    def ingest_source(source: ResponseFormat) -> DataFrame:
        files_df = materialize_as_parquet(read_response_files(spark, responses, source))
        loadable_df = files_df.filter(
            ~col("status").isin(CORRUPT, MISNAMED) & isnotnull("fetched_at")
        )
        raw_tables.add_new(
            source.table, loadable_df, [col("status") != READABLE, "path"]
        )
        return files_df

    source_dfs = run_concurrently(
        spark, *(partial(ingest_source, source) for source in RESPONSE_FORMATS)
    )
    files_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    )
    audit_columns = "source_table", "response_id", "status"
    rejected_df = files_df.filter(col("status") != READABLE).select(
        "path", *audit_columns
    )
    warehouse.quarantine("response_files", Layout("path")).replace_keys(
        files_df.select("path"), rejected_df
    )
    return files_df.select(
        *audit_columns,
        "cik",
        lower("symbol").alias("symbol"),
        *("page_kind", "page_span", "run_date", "batch_no", "fetched_at"),
        octet_length("body").cast("long").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def filing_docs_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten each filer's latest document into typed facts for mapped concepts, and store them."""
    raw_tables = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    documents_df = quarantine_bad_responses(
        latest_documents(raw_tables["filing_docs"]), warehouse, "filing_docs"
    )
    facts_df = document_facts(documents_df, raw_tables["concept_map"])
    return warehouse.store("filing_docs_ingest", facts_df.drop("unit_no"))


def decode_price_pages(pages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode price pages into bars, quarantining unreadable pages and bars with a null date."""
    bars_df = page_bars(
        quarantine_bad_responses(
            distinct_price_pages(pages_df), warehouse, "price_pages"
        )
    )
    undated_df = bars_df.filter(isnull("date")).drop("date")
    warehouse.quarantine("undated_bars", Layout("page_id")).upsert(
        undated_df, ["page_id"]
    )
    return bars_df.filter(isnotnull("date"))


def price_pages_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode paginated price responses into typed bars, and store them."""
    warehouse = Warehouse(spark, output)
    bars_df = decode_price_pages(RawTables(spark, data_dir)["price_pages"], warehouse)
    return warehouse.store("price_pages_ingest", bars_df.drop("fetched_at"))


def statement_page_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the latest income statement, balance sheet and cash flow pages into labeled values."""
    pages_df = latest_statement_pages(RawTables(spark, data_dir)["company_pages"])
    return extract_statement_figures(
        quarantine_bad_responses(pages_df, Warehouse(spark, output), "statement_pages")
    )


def ratio_page_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode each company's latest ratio page into dated values."""
    pages_df = latest_ratio_pages(RawTables(spark, data_dir)["company_pages"])
    return extract_ratio_figures(
        quarantine_bad_responses(pages_df, Warehouse(spark, output), "ratio_pages")
    ).drop("page_id")


def profile_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each company's reporting currency from its profile page, defaulting to USD."""
    return extract_reporting_currencies(
        latest_profiles(RawTables(spark, data_dir)["company_pages"])
    )


def response_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count fetched responses by source and status, and quarantine each rejected response once."""
    raw_tables = RawTables(spark, data_dir)
    source_dfs = [
        source.verdicts(raw_tables[source.table]) for source in RESPONSE_FORMATS
    ]
    statuses_df = materialize(reduce(DataFrame.unionByName, source_dfs))
    Warehouse(spark, output).quarantine("responses").replace(
        filter_rejected(statuses_df)
    )
    return statuses_df.groupBy("source_table", "status").agg(
        count("*").alias("responses"),
        F.sum(col("deliveries") - 1).alias("repeats"),
        F.max("body_length").alias("longest_body"),
    )
