"""Small, seeded raw tables with far more edge cases and invalid values than real input.

All data is synthetic, including the deliberately corrupted response bodies.
"""

import datetime
import json
import math
import random
from pathlib import Path

from tests.builders import (
    PointerPageBuilder,
    day,
    make_timestamp,
    to_epoch_millis,
    make_screener_body,
    write_raw_tables,
)

SYMBOLS = [
    "AA",
    "Ab.B",
    "BÉ",
    "cc",
    "DD",
    "EE",
    "FF",
    "GG",
    "HH",
    "II",
    "JJ",
    "KK",
    "LL",
    "MM",
]
CIKS = [
    "1",
    "1.0",
    "0000000002",
    "3",
    "4",
    "5",
    "6",
    "7",
    "n/a",
    None,
    "",
    "1" * 11,
    "99",
    " 8",
]

CHART_OF_ACCOUNTS = {
    "Balance Sheet": [
        ("Cash", "cash"),
        ("Debtors", "receivables"),
        ("Stock", "inventory"),
        ("Current assets", "current_assets"),
        ("Assets", "assets"),
        ("Short loans", "debt"),
        ("Long loans", "debt"),
        ("Current dues", "current_liabilities"),
        ("Dues", "liabilities"),
        ("Equity", "equity"),
    ],
    "Income Statement": [
        ("Sales", "revenue"),
        ("Fees & rents", "revenue"),
        ("Costs", "cogs"),
        ("Gross Profit", None),
        ("Wear", "depreciation"),
        ("Operating result", "operating_income"),
        ("Interest", "interest"),
        ("Result", "net_income"),
        ("Per share", "eps"),
        ("Share count", "shares"),
    ],
    "Cash Flow Statement": [
        ("Operating cash", "operating_cash"),
        ("Wear added back", "depreciation"),
        ("Plant", "capex"),
        ("Result (cash flow)", None),
    ],
    "Notes": [("Staff", None)],
}

METRICS = [
    ("EBIT", "Operating result", 2, False),
    ("EBITDA", "ebit", 3, False),
    ("Operating Margin", "trading result", 1, True),
    ("Gross Margin", "Gross Profit", 1, True),
    ("Return on Assets (ROA)", "Equity", 2, True),
    ("Return on Equity (ROE)", "Equity", 1, True),
    ("Asset Turnover", "Assets", 1, True),
    ("Accounts Receivable Turnover", "Nowhere", 1, True),
    ("Interest Coverage Ratio", "Interest", 1, True),
    ("Current Ratio", "Current dues", 1, True),
    ("Quick Ratio", "Current Ratio", 2, True),
    ("Cash Ratio", "Quick Ratio", 3, True),
    ("Debt to Equity Ratio", "Debt to Assets Ratio", 3, True),
    ("Debt to Assets Ratio", "Debt to Equity Ratio", 4, True),
    ("Spare Cash", "Operating cash", 1, False),
]

ALIASES = [
    ("turnover", "Sales"),
    ("count (basic)", "Staff"),
    ("count (diluted)", "Share count"),
    ("trading result", "Operating result"),
    ("left-over", "Spare Cash"),
    ("windfall", "Gains"),
]

TITLES = [
    "Turnover",
    " SALES ",
    "Fees and Rents",
    "Count (Basic)",
    "count",
    "Left/Over",
    "Windfall",
    "Assets (total)",
    "Equity",
    "Result",
    "EBIT",
    "Sales TTM",
    "TTM",
    "Current Ratio",
    "Coûts divers",
    "",
]

JUNK_VALUES = [
    None,
    "",
    ".",
    "n/a",
    "1,204",
    "NaN",
    "inf",
    "3d",
    True,
    {"a": 1},
    [],
    [[1]],
    "1\n",
    "\t2",
]
BAD_POINTERS = [-1, 9999, 2.0, "3", None, True, 2**40]
BAD_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"nodes":[',
    "[]",
    "7",
    '{"error":1}',
    '{"results":[]} x',
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    concepts = _generate_concept_map()
    source_rows = {
        "filing_facts": _generate_filing_facts(rng, concepts),
        "filing_docs": _generate_filing_docs(rng, concepts),
        "company_pages": _generate_company_pages(rng),
        "price_bars": _generate_price_bars(rng),
        "price_pages": _generate_price_pages(rng),
        "screener_batches": _generate_screener_batches(rng),
        "fx_observations": _generate_fx_observations(rng),
    }
    return write_raw_tables(
        output_dir,
        companies=_generate_companies(rng),
        concept_map=concepts,
        item_aliases=[(row_id, *alias) for row_id, alias in enumerate(ALIASES)],
        metric_tree=[(row_id, *metric) for row_id, metric in enumerate(METRICS)],
        screener_fields=[
            ("cap", "market_cap", False, 2),
            ("pe", "pe_ratio", False, 2),
            ("de", "debt_to_equity", False, None),
            ("re", "roe", False, 1),
            ("born", "founded", True, 3),
            ("sec", "sector", True, None),
            ("never", "never_seen", True, 0),
        ],
        **{
            name: _shuffle_with_duplicates(rng, rows)
            for name, rows in source_rows.items()
        },
    )


def _shuffle_with_duplicates(rng, rows) -> list[tuple]:
    """Shuffle the rows, assign sequential IDs and append duplicates of a 10% sample."""
    rows = list(rows)
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=-3)]
    return rows_with_ids + rng.sample(rows_with_ids, len(rows_with_ids) // 10)


def _maybe_replace(rng, value, replacements, probability=0.06):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_amount(rng) -> float:
    """Sample from a small set of amounts so zeros, equal values and rounding ties are common."""
    return (
        rng.choice([0, 5, 15, 25, -40, 64, 128, 129, 320, 1600, 3200, 12.5, 0.35]) * 1.0
    )


def _random_json_number(rng):
    amount = _random_amount(rng)
    return _maybe_replace(
        rng,
        rng.choice([amount, amount, f" {amount} ", f"{amount}e1"]),
        JUNK_VALUES,
        0.15,
    )


def _generate_companies(rng):
    for symbol, cik in zip(SYMBOLS, CIKS, strict=True):
        sector = _maybe_replace(rng, "Utilities", [None, "utilities", "Energy"], 0.3)
        attributes = [_maybe_replace(rng, "x", [None, "y", ""], 0.2) for _ in range(7)]
        yield symbol, _maybe_replace(
            rng, f'"{symbol}" Ltd', [None]
        ), sector, *attributes, cik


def _generate_concept_map() -> list[tuple]:
    entries = [
        (f"C{item}", item, statement, order // 2, role)
        for statement, items in CHART_OF_ACCOUNTS.items()
        for order, (item, role) in enumerate(items)
    ]
    entries += [
        ("Revenues", "Sales", "Notes", 77, "cash"),
        ("Eps", "Per share", "Notes", 0, None),
    ]
    return [(row_id, *entry) for row_id, entry in enumerate(entries)]


def _generate_filing_facts(rng, concepts):
    periods_by_cik = {
        1: ["Q1", "Q2", "Q3", "FY"],
        2: ["Q1", "Q2", "Q3", "Q4"],
        3: ["Q2", "Q4"],
        4: ["Q2", "Q4", "H1", "FY"],
        5: ["FY"],
        6: ["Q1", "Q2", "Q3", "Q4", "FY", "q1", "X_Y"],
        8: ["Q2", "Q3", "FY"],
    }
    quarter_ends = {"Q1": "05-31", "Q2": "08-31", "Q3": "11-30"}
    for cik, periods in periods_by_cik.items():
        currency = rng.choice(["USD", "AAA", "BBB", "CCC", "ZZZ"]) if cik > 2 else "USD"
        for year, period in (
            (year, period) for year in range(2022, 2026) for period in periods
        ):
            year_end = day(f"{year}-03-01") - datetime.timedelta(days=1)
            end_date = (
                day(f"{year - 1}-{quarter_ends[period]}")
                if period in quarter_ends
                else year_end
            )
            end_date -= datetime.timedelta(
                days=periods.index(period) // 4 + (period == "H1")
            )
            for _, concept, item, *_ in concepts * 2:
                if rng.random() < 0.3:
                    continue
                units = {"Per share": f"{currency}/shares", "Share count": "shares"}
                filing_date = end_date + datetime.timedelta(
                    days=rng.choice([30, 30, 31, 400])
                )
                yield (
                    f"{cik:010d}",
                    "us-gaap" if cik < 5 else "ifrs-full",
                    _maybe_replace(rng, concept, ["Other", "csales", "Rare"]),
                    _maybe_replace(
                        rng, units.get(item, currency), ["usd", "shares", "AAA"]
                    ),
                    rng.choice([None, day(f"{year - 1}-03-01")]),
                    _maybe_replace(rng, end_date, [day(f"{year - 1}-02-28")]),
                    _maybe_replace(
                        rng, _random_amount(rng), [None, math.nan, math.inf]
                    ),
                    f"{cik}-{filing_date}-{rng.randrange(2)}",
                    _maybe_replace(rng, year, [None], 0.02),
                    _maybe_replace(rng, period, [None], 0.02),
                    _maybe_replace(
                        rng, "10-Q", ["10-k/a", "20-F", "8-K", None, "10-K "], 0.2
                    ),
                    filing_date,
                )
    end_date = day("2024-01-01")
    yield "0000000007", "us-gaap", "CSales", "USD", None, end_date, 1.0, "7", None, "FY", "10-K", end_date


def _generate_filing_docs(rng, concepts):
    def generate_fact():
        fields = {
            "start": "2023-01-01",
            "end": rng.choice(["2023-12-31", "2024-12-31", "2024-02-30", "2024-1-1"]),
            "val": _random_amount(rng),
            "accn": 'a "quoted": {[ text',
            "fy": rng.choice([2023, 2024]),
            "fp": rng.choice(["FY", "Q1"]),
            "form": rng.choice(["10-K", "10-k/a", "8-K"]),
            "filed": rng.choice(["2025-02-01", "2025-03-01"]),
        }
        bad_values = [None, "7", 7.5, True, [], 2**40]
        sampled_fields = {
            key: _maybe_replace(rng, v, bad_values)
            for key, v in fields.items()
            if rng.random() > 0.03
        }
        return _maybe_replace(rng, sampled_fields, [None, 3, "x", []])

    def generate_object(keys, value_factory):
        json_object = {
            key: value_factory() for key in rng.sample(keys, min(len(keys), 12))
        }
        return _maybe_replace(
            rng, json_object, [None, [], "x", json.dumps(json_object)]
        )

    def generate_concept():
        units = ["USD", "aaa", "units"]
        return {
            "label": "x",
            "units": generate_object(
                units, lambda: [generate_fact() for _ in range(4)]
            ),
        }

    concept_names = [entry[1] for entry in concepts] + ["Other"]
    for cik in (1, 1, 1, 3, 3, 20, 21):
        facts = {
            taxonomy: generate_object(concept_names, generate_concept)
            for taxonomy in ("us-gaap", "dei")
        }
        yield f"{cik:010d}", make_timestamp(rng.randrange(2)), json.dumps(
            {"facts": facts}, indent=1
        )
    for body in (*BAD_BODIES, '{"facts":[]}', '{"facts":{}}'):
        yield "0000000002", make_timestamp(5), body
    yield "0000000001", make_timestamp(9), '{"facts":{"us-gaap":'


def _generate_company_pages(rng):
    for symbol in (*SYMBOLS, "unlisted"):
        for page_type in (
            "income",
            "balance",
            "cashflow",
            "ratios",
            "profile",
            "other",
        ) * 3:
            body = (
                _generate_profile_page(rng)
                if page_type == "profile"
                else _generate_table_page(rng)
            )
            yield (
                rng.choice([symbol, symbol.lower()]),
                page_type,
                rng.choice(["annual", "quarterly", None]),
                make_timestamp(rng.randrange(2)),
                _maybe_replace(
                    rng, body, [*BAD_BODIES, '{"nodes":[]}', '{"nodes":{}}'], 0.25
                ),
            )


def _generate_table_page(rng) -> str:
    page = PointerPageBuilder()
    dates = [
        "2024-12-31",
        "2024-08-31",
        "2024-06-30",
        "2024-05-31",
        "2024-02-29",
        "2023-12-31",
    ]
    dates += ["2023-06-30", "2023-02-28", "2023-02-29", "TTM", None]
    quarters = ["Q1", "Q2", "Q3", "Q4", "FY", "H1", "H2", "9M", 4, None]
    entries = {
        "datekey": page.cells(rng.sample(dates, rng.choice([3, 8]))),
        "fiscalQuarter": page.cells(rng.sample(quarters, rng.choice([1, 5, 8]))),
        "fiscalYear": page.cells(
            [rng.choice([2023, "2024", 2024, 2024.5]) for _ in range(7)]
        ),
    }
    for key in rng.sample(["a", "B", "c.d", "e", "f", "g", "h"], 6):
        num_cells = rng.randint(5, 9)
        cells = [
            _maybe_replace(rng, _random_json_number(rng), [[2.5, "est"]])
            for _ in range(num_cells)
        ]
        pointers = [
            _maybe_replace(rng, page.slot(cell), BAD_POINTERS) for cell in cells
        ]
        entries[key] = _maybe_replace(
            rng, page.slot(pointers), [pointers[0]] * 7 + BAD_POINTERS, 0.25
        )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            page.title(key, _maybe_replace(rng, rng.choice(TITLES), [7, None]))
    labels = [
        f"{quarter} {rng.choice([2023, 2024])} (restated)" for quarter in quarters
    ]
    labels = rng.choice([None, [], [5], rng.sample([*labels, "Current", None], 8)])
    body = json.loads(page.body(entries, labels))
    irrelevant_nodes = [
        None,
        3,
        {"type": "skip", "data": page.slots[:1]},
        {"type": "data", "data": []},
    ]
    second_table = {"type": "data", "data": page.slots[:1]}
    body["nodes"] = [*rng.sample(irrelevant_nodes, 2), *body["nodes"], second_table]
    return json.dumps(body)


def _generate_profile_page(rng) -> str:
    listing = {"symbol": 0, "currency": _maybe_replace(rng, 2, BAD_POINTERS, 0.2)}
    first_slots = [
        {"currency": 1},
        "XXX",
        rng.choice(["aaa", "BBB", "ccc", "", 5, " usd"]),
        listing,
    ]
    second_slots = [{"symbol": 0, "currency": 1}, "YYY"]
    return json.dumps(
        {
            "nodes": [
                {"type": "data", "data": slots}
                for slots in ([], first_slots, second_slots)
            ]
        }
    )


def _generate_price_bars(rng):
    trading_days = [
        day("2024-01-01") + datetime.timedelta(days=n) for n in range(560) if n % 7 < 5
    ]
    market_returns = {date: rng.gauss(0, 0.02) for date in trading_days}
    for symbol_index, symbol in enumerate((*SYMBOLS, "unlisted")):
        close = 16.0
        symbol_days = trading_days[rng.choice([0, 0, 0, 300, 395]) :]
        for date in [day("2020-05-31"), day("2020-06-01")][
            : symbol_index % 3
        ] + symbol_days:
            if symbol_index != 4:
                log_return = market_returns.get(date, 0) + rng.gauss(
                    0, rng.choice([0.01] * 9 + [0.06])
                )
                close = round(close * math.exp(log_return), 1)
            for _ in range(_maybe_replace(rng, 1, [0, 0, 2, 3], 0.1)):
                ohlcv = [
                    close,
                    close + 0.5,
                    close - 0.25,
                    close,
                    rng.choice([0, 50.0, 125.0]),
                ]
                bad_values = [None, math.nan, math.inf, 0.0, -1.0]
                yield (
                    rng.choice([symbol, symbol.lower()]),
                    to_epoch_millis(date) + rng.choice([0, 86_399_999]),
                    *[
                        _maybe_replace(
                            rng, value, bad_values, 0.02 * (symbol_index % 2)
                        )
                        for value in ohlcv
                    ],
                    make_timestamp(rng.randrange(2)),
                )


def _generate_price_pages(rng):
    def generate_bar():
        timestamp_ms = to_epoch_millis(
            day("2025-06-20") + datetime.timedelta(days=rng.randrange(-3, 30))
        )
        old_timestamp_ms = to_epoch_millis(day("2024-03-04"))
        timestamp_ms = _maybe_replace(
            rng,
            timestamp_ms,
            [None, str(timestamp_ms), timestamp_ms + 0.5, -1, old_timestamp_ms],
            0.2,
        )
        return _maybe_replace(
            rng,
            {"t": timestamp_ms, **{key: _random_json_number(rng) for key in "ohlcv"}},
            [None, 1],
        )

    for symbol in (*SYMBOLS[:8], "new") * 3:
        body = json.dumps(
            {"results": [generate_bar() for _ in range(rng.randrange(8))]}
        )
        yield symbol, make_timestamp(rng.randrange(2)), _maybe_replace(
            rng, body, BAD_BODIES, 0.2
        )


def _generate_screener_batches(rng):
    def generate_fields():
        fields = {
            "cap": rng.choice([1e8, 5e8, 99e6]),
            "pe": rng.choice([5, 5.5, 8, 0]),
            "de": rng.choice([0, 2, 0.0125, 1]),
            "re": _maybe_replace(rng, rng.choice([1.0005, 2.001]), [900, -40000]),
            "born": rng.choice([1999, 1999, "1999", None, "x"]),
            "sec": rng.choice(["a", "A", None]),
            **{
                key: _random_json_number(rng)
                for key in ("odd.key`", "Symbol", "Dup", "dup")
            },
            "empty": None,
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.8
        }
        return _maybe_replace(rng, sampled_fields, [{}, None, [], 1])

    all_symbols = [*SYMBOLS, *(f"U{i}" for i in range(20))]
    for run_date in ("2025-04-30", "2025-05-31", "2025-06-30", "2025-03-31"):
        for batch_no in range(5):
            fields_by_symbol = {
                rng.choice([s, s.lower()]): generate_fields()
                for s in rng.sample(all_symbols, 10)
            }
            yield day(run_date), batch_no, make_timestamp(0), make_screener_body(
                fields_by_symbol
            )
        for body in (
            *rng.sample(BAD_BODIES, 3),
            '{"data":{"data":[]}}',
            '{"data":{"data":{}}}',
        ):
            yield day(run_date), 0, make_timestamp(0), body


def _generate_fx_observations(rng):
    series = ["AAAd", "AAAm", "BBBd", "BBBm", "CCCq", "CCCw", "USDd"]
    for currency, frequency in ((name[:3], name[3]) for name in series):
        initial_rate = "." if (currency, frequency) == ("BBB", "d") else "2"
        yield currency, frequency, day("2007-12-31"), ".", currency == "BBB"
        yield currency, frequency, day("2008-01-01"), initial_rate, False
        for _ in range(60):
            year = rng.randint(2022, 2024)
            month = rng.randint(1, 12)
            date = datetime.date(year, month, rng.choice([1, 15]))
            rate = rng.choice(
                ["1.2345", "1.2346", " 0.5 ", "3.2", "0", ".", None, "1e1"]
            )
            yield currency, frequency, date, rate, False
