"""Star schema for USD values: a fact table with company, item and period dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from ledgerlake.operators.companies import PROFILE_COLUMNS


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose surrogate key is a hash of its natural key.

    Hashing lets fact rows derive their keys without a lookup and keeps keys stable across loads.
    """

    name: str
    natural_key: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    def surrogate(self) -> Column:
        """Return an expression that hashes the natural key into the surrogate key."""
        return xxhash64(self.natural_key).alias(self.key)

    def members(self, df: DataFrame) -> DataFrame:
        """Extract distinct dimension rows from any DataFrame with the dimension's columns."""
        return df.select(
            self.surrogate(), self.natural_key, *self.attributes
        ).distinct()


DIM_COMPANY = Dimension("company", "symbol", ("cik", *PROFILE_COLUMNS))
DIM_ITEM = Dimension("item", "item", ("statement_type", "sort_order_item"))
DIM_PERIOD = Dimension("period", "header", ("fiscal_year", "fiscal_period"))
DIMENSIONS = (DIM_COMPANY, DIM_ITEM, DIM_PERIOD)


def build_fact_table(usd_lines_df: DataFrame, filers_df: DataFrame) -> DataFrame:
    """Return the dimension keys and value, with one row per USD line and listed share class."""
    surrogate_keys = [dimension.surrogate() for dimension in DIMENSIONS]
    return usd_lines_df.join(filers_df, "cik").select(*surrogate_keys, "value")
