"""The company directory, which determines the companies that each load processes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, min_by

from ledgerlake.functions.text import is_valid_cik, pad_cik

PROFILE_COLUMNS = ("company_name", "sector", "industry", "market_cap_group", "country")
RATED_PROFILE_COLUMNS = (*PROFILE_COLUMNS, "analyst_rating", "ma50_vs_200d")
FULL_PROFILE_COLUMNS = (
    *PROFILE_COLUMNS,
    "exchange_name",
    "analyst_rating",
    "ma50_vs_200d",
    "tag_text",
)


def build_company_directory(
    companies: DataFrame, sector: str | None = None
) -> DataFrame:
    """Return companies with lowercase symbols and padded CIKs, optionally filtered by sector.

    Attribute columns missing from ``companies`` are added as nulls.
    """
    missing = [
        name
        for name in (*FULL_PROFILE_COLUMNS, "cik_raw")
        if name not in companies.columns
    ]
    if missing:
        companies = companies.withColumns(
            {name: lit(None).cast("string") for name in missing}
        )
    if sector is not None:
        companies = companies.filter(col("sector") == sector)
    cik_code = pad_cik(col("cik_raw"))
    return companies.withColumns(
        {
            "symbol": lower("symbol"),
            "cik_code": cik_code,
            "cik_valid": is_valid_cik(cik_code),
        }
    ).drop("cik_raw")


def get_listed_filers(companies: DataFrame, *attributes: str) -> DataFrame:
    """Return the ``symbol``, ``cik`` and ``attributes`` of directory rows with a valid CIK.

    A filer has one row per share class.
    """
    return companies.filter("cik_valid").select(
        "symbol", col("cik_code").alias("cik"), *attributes
    )


def get_filer_sectors(companies: DataFrame) -> DataFrame:
    """Return one row per listed filer, with the ``sector`` of its alphabetically first symbol."""
    filers = get_listed_filers(companies, "sector")
    return filers.groupBy("cik").agg(min_by("sector", "symbol").alias("sector"))


def filter_by_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is in the directory, ignoring case."""
    listed = companies.select(col("symbol").alias("listed_symbol"))
    return df.join(listed, lower("symbol") == col("listed_symbol"), "left_semi")


def with_profile(
    df: DataFrame, companies: DataFrame, attributes: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the company's ``attributes`` and place them directly after ``symbol``."""
    other_columns = [name for name in df.columns if name != "symbol"]
    profiles = companies.select("symbol", *attributes)
    return df.join(profiles, "symbol", how).select(
        "symbol", *attributes, *other_columns
    )
