"""Strictly typed accessors for JSON values stored as variants.

Variant casts are lenient: they coerce ``true`` to 1 and 7 to '7'. These accessors return null when
a value does not have the requested JSON type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, substring_index, when

from ledgerlake.functions.numbers import finite_or_null


def get_field(value: Column, key: str) -> Column:
    """Return an object's field, or null if it is missing or ``value`` is not an object.

    A cast is much cheaper than a path lookup when most values lack the field.
    """
    return value.try_cast(f"struct<{key}:variant>")[key]


def json_type(value: Column) -> Column:
    """Return the variant type without parameters, e.g. 'STRING', 'DECIMAL' or 'VOID' for null."""
    return substring_index(schema_of_variant(value), "(", 1)


def is_number_type(type_name: Column) -> Column:
    """Return whether a ``json_type`` result is numeric."""
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")


def as_string(value: Column) -> Column:
    """Extract a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column, integer_type: str = "int") -> Column:
    """Extract a JSON integer, returning null if it overflows ``integer_type``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(integer_type))


def as_double(value: Column) -> Column:
    """Extract a finite JSON number as a double."""
    return when(
        is_number_type(json_type(value)), finite_or_null(value.try_cast("double"))
    )


def as_date(value: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null if it is invalid."""
    text = value.try_cast("string")
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Extract a JSON object as a map of keys to variants."""
    return value.try_cast("map<string,variant>")
