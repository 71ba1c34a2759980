"""Helpers for building small test corpora of synthetic words."""

import random
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

from ledgerlake.execution import create_local_dataframe

SYLLABLES = "ba ke li mo nu pa re si to vu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_key lane lanes rank salt content digest winner kept fingerprint component_id root score
    statistics toxic shard bin_id token_start item_id coverage host payload capture size
    form output ids position row_no start length curve_key block word words count phrase n
""".split()


def generate_prose(seed: int, num_words: int = 60, syllables=SYLLABLES) -> str:
    """Generate deterministic text of synthetic words, grouped into eight-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 8]) for start in range(0, num_words, 8))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` pairs or from texts, with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def evaluate_column(spark, column, texts) -> list:
    """Evaluate a column expression over ``text`` and return the values in ``doc_id`` order."""
    rows = (
        with_conflicting_columns(make_documents_df(spark, texts))
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, keeping duplicates."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or ["*"])).collect()), key=repr
    )


def write_tables(output_dir: Path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def run_sql(sql: str, data_dir: str):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql).to_arrow_table()
