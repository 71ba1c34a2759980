"""Reshape map columns into wide tables with dynamic column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, map_from_arrays, map_values, map_zip_with

from ledgerlake.functions.text import distinct_column_names, string_array_literal

KEY = "key"


def map_to_columns(
    df: DataFrame,
    map_col: str,
    types_by_key: Mapping[str, str],
    reserved_names: Sequence[str] = (),
) -> DataFrame:
    """Replace ``map_col`` with one column per key of ``types_by_key``, preserving key order.

    A key that collides with another column or with ``reserved_names`` gets a numbered name. Each
    new column stores its original key in its metadata.
    """
    other_cols = [name for name in df.columns if name != map_col]
    names_by_key = distinct_column_names(types_by_key, [*other_cols, *reserved_names])
    # map_zip_with puts all values in key order in one pass; per-key lookups would each scan the map.
    key_map = map_from_arrays(
        string_array_literal(types_by_key), string_array_literal(types_by_key)
    )
    values = map_values(map_zip_with(key_map, map_col, lambda key, _, value: value))
    columns = [
        expr(f"try_cast({map_col}[{index}] as {types_by_key[key]})").alias(
            name, metadata={KEY: key}
        )
        for index, (key, name) in enumerate(names_by_key.items())
    ]
    return df.withColumn(map_col, values).select(*other_cols, *columns)


def get_column_names_by_key(wide_df: DataFrame) -> dict[str, str]:
    """Map each original key to its column name in the output of ``map_to_columns``."""
    keyed_fields = [field for field in wide_df.schema.fields if KEY in field.metadata]
    return {field.metadata[KEY]: field.name for field in keyed_fields}
