"""Selection of the companies in scope for a load."""

import copy
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.operators.companies import (
    RATED_PROFILE_COLUMNS,
    build_company_directory,
    get_listed_filers,
    filter_by_companies,
)
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.raw_tables import RawTables

logger = logging.getLogger(__name__)

DEFAULT_SECTOR = "Utilities"


@dataclass(frozen=True)
class SectorFilter:
    """A filter for the named sectors or, with ``all_others``, any other sector including null."""

    names: tuple[str, ...]
    all_others: bool = False

    def condition(self) -> Column:
        """Return a predicate that matches the selected companies."""
        return col("sector").isin(*self.names).eqNullSafe(True) != self.all_others


class WorkList:
    """The companies in scope, optionally filtered by sector, and their raw data.

    With a sector filter, other companies' rows are dropped before any decoding or shuffling. An
    empty sector raises ``ValueError`` unless ``allow_empty`` is set, since loading it would
    overwrite valid tables with empty ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        sector: str | SectorFilter | None = None,
        allow_empty: bool = False,
    ):
        self.raw = RawTables(spark, data_dir)
        self._is_everyone = sector is None
        if isinstance(sector, SectorFilter):
            self.companies = build_company_directory(self.raw["companies"]).filter(
                sector.condition()
            )
        else:
            self.companies = build_company_directory(self.raw["companies"], sector)
        if not (self._is_everyone or allow_empty) and self.companies.isEmpty():
            raise ValueError(f"no company is in sector '{sector}'")

    @property
    def symbols(self) -> DataFrame:
        """The symbols of the companies in scope."""
        return self.companies.select("symbol")

    def narrowed(self, symbols: DataFrame) -> "WorkList":
        """Return a copy of this work list filtered to ``symbols``."""
        subset = copy.copy(self)
        subset.companies = self.companies.join(symbols, "symbol", "left_semi")
        subset._is_everyone = False
        return subset

    def by_symbol(self, table_name: str) -> DataFrame:
        """Read a raw table keyed by symbol, filtered to the companies in scope."""
        df = self.raw[table_name]
        return df if self._is_everyone else filter_by_companies(df, self.companies)

    def by_filer(self, table_name: str) -> DataFrame:
        """Read a raw table keyed by CIK, filtered to the companies in scope."""
        df = self.raw[table_name]
        if self._is_everyone:
            return df
        return df.join(get_listed_filers(self.companies), "cik", "left_semi")


def company_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sector: str = DEFAULT_SECTOR,
) -> DataFrame:
    """List a sector's companies with padded, validated CIKs.

    The result is written to the warehouse unless it is empty.
    """
    companies = build_company_directory(
        RawTables(spark, data_dir)["companies"], sector
    ).select("symbol", *RATED_PROFILE_COLUMNS, "cik_code", "cik_valid")
    if companies.isEmpty():
        logger.warning("no company is in sector '%s'; nothing is written", sector)
        return companies
    return Warehouse(spark, output).store("company_discovery", companies)
