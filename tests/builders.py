"""Builders for small synthetic test inputs."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlake.execution import create_local_dataframe
from ledgerlake.sources.raw_tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LINE_SCHEMA = """
    cik string, item string, header string, statement_type string, sort_order_item int,
    fiscal_year int, fiscal_period string, period_date date, original_value double,
    original_currency string, filing_type string, calc_role string"""

# (concept, statement, sort order, role); the concept is also used as the item name.
ACCOUNTS = [
    ("Sales", "Income Statement", 1, "revenue"),
    ("Profit", "Income Statement", 2, "net_income"),
    ("Gross Profit", "Income Statement", 3, None),
    ("Eps", "Income Statement", 4, "eps"),
    ("Cash", "Balance Sheet", 5, "cash"),
    ("Payables", "Balance Sheet", 6, "current_liabilities"),
    ("Shares", "Balance Sheet", 7, "shares"),
    ("Inflow", "Cash Flow Statement", 8, "operating_cash"),
    ("Capex", "Cash Flow Statement", 9, "capex"),
]
CHART_OF_ACCOUNTS = [
    (row_id, name, name, *rest) for row_id, (name, *rest) in enumerate(ACCOUNTS)
]

PERIOD_ENDS = {"Q1": "03-31", "Q2": "06-30", "Q3": "09-30", "FY": "12-31"}

day = datetime.date.fromisoformat


def make_timestamp(hours: int) -> datetime.datetime:
    return datetime.datetime(2025, 7, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def to_epoch_millis(date: datetime.date) -> int:
    return (date - datetime.date(1970, 1, 1)).days * 86_400_000


def make_raw_table(table_name: str, rows) -> pa.Table:
    """Build a raw table from tuples in column order or dicts; omitted dict keys become null."""
    column_types = dict(column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_raw_df(spark, table_name: str, rows):
    return spark.createDataFrame(make_raw_table(table_name, rows))


def write_raw_tables(output_dir: Path, **tables) -> str:
    """Write every raw table to Parquet, using an empty table for any not provided."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_company(symbol: str, cik, **attributes) -> dict:
    return {"symbol": symbol, "cik_raw": None if cik is None else str(cik)} | attributes


def make_fact(concept: str, header: str, value, cik: int = 1, **overrides) -> dict:
    """Build a year-to-date USD fact for a calendar period, filed 30 days after period end."""
    period, year = header.split("_")
    end_date = day(f"{year}-{PERIOD_ENDS[period]}")
    return {
        "cik": f"{cik:010d}",
        "taxonomy": "us-gaap",
        "concept": concept,
        "unit_code": "USD",
        "start_date": day(f"{year}-01-01"),
        "end_date": end_date,
        "val": value,
        "accn": f"{cik}-{header}",
        "fy": int(year),
        "fp": period,
        "form": "10-K" if period == "FY" else "10-Q",
        "filed": end_date + datetime.timedelta(30),
    } | overrides


def make_facts(*rows: dict) -> list[dict]:
    """Assign each fact a sequential ``fact_id`` in ingestion order."""
    return [row | {"fact_id": fact_id} for fact_id, row in enumerate(rows)]


def make_bars(**closes_by_symbol: dict) -> list[tuple]:
    """Build raw bars from each symbol's closes by date, with high-low range 2 and volume 3."""
    daily_closes = [
        (symbol, *close)
        for symbol, closes in closes_by_symbol.items()
        for close in closes.items()
    ]
    return [
        (
            bar_id,
            symbol,
            to_epoch_millis(day(date)),
            c,
            c and c + 1,
            c and c - 1,
            c,
            3,
            make_timestamp(0),
        )
        for bar_id, (symbol, date, c) in enumerate(daily_closes)
    ]


def make_line(item, header, value, statement="Income Statement", **overrides):
    """Build a statement line, defaulting to CIK '1' and using ``item`` as its ``calc_role``."""
    period, year = header.split("_")
    defaults = {
        "cik": "1",
        "item": item,
        "header": header,
        "statement_type": statement,
        "sort_order_item": 1,
        "fiscal_year": int(year),
        "fiscal_period": period,
        "period_date": day(f"{year}-09-30"),
        "original_value": value,
        "original_currency": "USD",
        "filing_type": "10-K",
        "calc_role": item,
    }
    return tuple((defaults | overrides).values())


def make_lines_df(spark, lines):
    return create_local_dataframe(spark, lines, LINE_SCHEMA)


def collect_row_set(df, *columns) -> set[tuple]:
    """Collect rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class PointerPageBuilder:
    """Encodes nested values in the company page format: a flat array with index pointers."""

    def __init__(self):
        self.slots = [None]

    def slot(self, value) -> int:
        self.slots.append(value)
        return len(self.slots) - 1

    def cells(self, values) -> int:
        return self.slot([self.slot(value) for value in values])

    def title(self, key, title) -> None:
        self.slot({"id": self.slot(key), "title": self.slot(title)})

    def body(self, entries: dict, labels=None) -> str:
        self.slots[0] = {"financialData": self.slot(entries)}
        if labels is not None:
            columns = self.cells([{"t": label} for label in labels])
            self.slots[0]["column"] = self.slot({"columns": columns})
        return json.dumps({"nodes": [{"type": "data", "data": self.slots}]})


def make_ratio_page(dates, **ratios) -> str:
    page = PointerPageBuilder()
    entries = {"datekey": page.cells(dates)}
    for name, values in ratios.items():
        entries[name] = page.cells(values)
        page.title(name, name)
    return page.body(entries)


def make_statement_page(title: str, values_by_label: dict) -> str:
    """Build a single-entry statement page from values keyed by column label."""
    page = PointerPageBuilder()
    page.title("entry", title)
    return page.body(
        {"entry": page.cells(values_by_label.values())}, list(values_by_label)
    )


def make_screener_body(fields_by_symbol: dict) -> str:
    return json.dumps({"data": {"data": fields_by_symbol}})


def make_price_page(fetch_hour: int, symbol: str, closes: dict) -> tuple:
    results = [
        {"t": to_epoch_millis(day(date)), "c": close, "v": 1}
        for date, close in closes.items()
    ]
    return (
        fetch_hour,
        symbol,
        make_timestamp(fetch_hour),
        json.dumps({"results": results}),
    )


def make_sales_document(
    cik: int, year: int, value: float, fetch_hour: int = 0
) -> tuple:
    fact = {
        "end": f"{year}-12-31",
        "val": value,
        "fy": year,
        "fp": "FY",
        "form": "10-K",
    }
    units = {"units": {"USD": [fact | {"filed": "2025-03-01"}]}}
    body = json.dumps({"facts": {"us-gaap": {"Sales": units}}})
    return cik, f"{cik:010d}", make_timestamp(fetch_hour), body
