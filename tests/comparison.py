"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import shutil
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.plans.sql import resolve_statement_dependencies
from ledgerlake.sources.raw_tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-11
ABSOLUTE_TOLERANCE = 1e-9

# All filing facts, with reloaded filers' raw facts replaced by those parsed from their documents.
REPLACED_FACTS_SQL = """
WITH reloaded AS (SELECT cik FROM filer_replace WHERE origin = 'document')
SELECT * FROM filing_facts ANTI JOIN reloaded USING (cik)
UNION ALL
SELECT row_number() OVER (ORDER BY unit_place, fact_no), cik, taxonomy, concept, unit_code,
       start_date, end_date, val, accn, fy, fp, form, filed
FROM document_facts SEMI JOIN reloaded USING (cik) WHERE end_date IS NOT NULL AND filed IS NOT NULL
"""


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def compute_expected_rows(statement_name: str, data_dir: str) -> pa.Table:
    """Return a reference SQL statement's result, computing shared dependencies only once."""
    connection = database(data_dir)
    for step, sql in resolve_statement_dependencies(statement_name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
    return connection.table(statement_name).to_arrow_table()


def copy_tables_with_document_facts(data_dir: str, output_dir: Path) -> str:
    """Copy the raw tables, replacing reloaded filers' facts with those from their documents."""
    shutil.copytree(data_dir, output_dir)
    compute_expected_rows("filer_replace", data_dir)
    database(data_dir).execute(
        f"COPY ({REPLACED_FACTS_SQL}) TO '{output_dir}/filing_facts.parquet'"
    )
    return str(output_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    list_columns = [
        field.name for field in actual.schema if pa.types.is_list(field.type)
    ]
    exact_columns = [
        name for name in actual.column_names if name not in float_columns + list_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            actual_values, expected_values = (
                pc.cast(table[name], "double").to_numpy()
                for table in (actual, expected)
            )
            matches = np.isclose(
                actual_values, expected_values, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE
            )
            matches |= pc.and_(
                actual[name].is_null(), expected[name].is_null()
            ).to_numpy()
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            matches = np.array(
                [
                    actual_value == expected_value
                    for actual_value, expected_value in pairs
                ],
                dtype=bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, first in {actual.take(mismatch_indices[:1]).to_pylist()}"
            f" instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )
