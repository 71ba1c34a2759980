"""Helpers for decoding pointer-encoded company pages.

A page is a list of nodes. A data node is a flat array of slots in which nested values are replaced
by pointers: indexes of other slots in the same node. A table is a slot that maps entry keys to
lists of cell pointers; the titles for those keys are stored in separate slots.
A dangling pointer resolves to null, so only the cells that depend on it are lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    map_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgerlake.execution import evaluate_once
from ledgerlake.functions.json_values import (
    as_integer,
    as_array,
    as_object,
    as_string,
    get_field,
)
from ledgerlake.functions.numbers import to_number
from ledgerlake.sources.responses import COMPANY_PAGES

NODES_SCHEMA = "array<struct<type:string, data:array<variant>>>"
TABLE_KEY = "financialData"


def data_nodes() -> Column:
    """Return the slot array of each data node in a readable page."""
    nodes = COMPANY_PAGES.root(NODES_SCHEMA)
    slots = transform(nodes, lambda node: when(node["type"] == "data", node["data"]))
    return array_compact(slots)


def resolve_pointer(pointer: Column, slots: Column | str = "slots") -> Column:
    """Return the slot referenced by ``pointer``."""
    return get(slots, as_integer(pointer))


def resolve_pointers(pointers: Column) -> Column:
    """Return the slots referenced by ``pointers``, or null if it is not an array."""
    return transform(as_array(pointers), lambda pointer: resolve_pointer(pointer))


def cell_value(cell: Column) -> Column:
    """Return a cell's value, using the first element if the cell is an array."""
    return coalesce(get(as_array(cell), 0), cell)


def entry_values(key: str) -> Column:
    """Return the cell values of entry ``key`` in a row produced by ``extract_page_tables``."""
    return transform(
        resolve_pointers(resolve_pointer(get_field(col("entries"), key))), cell_value
    )


def extract_page_tables(pages: DataFrame) -> DataFrame:
    """Extract the first table's ``slots`` and ``entries`` from each readable page that has one."""
    tables = F.filter(
        data_nodes(), lambda slots: get_field(get(slots, 0), TABLE_KEY).isNotNull()
    )
    return (
        pages.withColumn("slots", explode(F.slice(tables, 1, 1)))
        .drop("document", "body")
        .withColumn("entries", resolve_pointer(get_field(get("slots", 0), TABLE_KEY)))
    )


def explode_titled_entries(tables: DataFrame) -> DataFrame:
    """Return one row per table and titled entry, with ``entry_key``, ``title`` and ``pointer``."""
    captions = transform(
        F.filter("slots", lambda slot: get_field(slot, "title").isNotNull()),
        lambda slot: struct(
            as_string(resolve_pointer(get_field(slot, "id"))).alias("entry_key"),
            as_string(resolve_pointer(get_field(slot, "title"))).alias("title"),
        ),
    )

    def with_title(entry: Column) -> Column:
        matches = F.filter(
            "captions", lambda c: (c["entry_key"] == entry.key) & c["title"].isNotNull()
        )
        title = try_element_at(matches, lit(-1))["title"]
        return struct(
            entry.key.alias("entry_key"),
            title.alias("title"),
            entry.value.alias("pointer"),
        )

    entries = transform(map_entries(as_object(col("entries"))), with_title)
    return tables.withColumn("captions", captions).select(
        "*", inline(F.filter(entries, lambda entry: entry["title"] != ""))
    )


def explode_numeric_cells(
    entries: DataFrame, cells: Column, metadata_col: str
) -> DataFrame:
    """Return one row per numeric cell, with ``column_no``, ``column`` and ``value``.

    ``metadata_col`` names an array of per-column metadata; columns with null metadata are skipped.
    """
    return (
        entries.select("*", posexplode(cells).alias("column_no", "cell"))
        .withColumns(
            {
                "column": get(metadata_col, "column_no"),
                "text": cell_value(col("cell")).cast("string"),
            }
        )
        .withColumn("value", evaluate_once(to_number(col("text"))))
        .dropna(subset=["column", "value"])
    )
