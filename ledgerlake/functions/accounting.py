"""Financial statement types and regulatory filing types."""

from pyspark.sql import Column
from pyspark.sql.functions import upper

BALANCE_SHEET = "Balance Sheet"
INCOME_STATEMENT = "Income Statement"
COMPREHENSIVE_INCOME = "Comprehensive Income"
CASH_FLOW_STATEMENT = "Cash Flow Statement"

# All statement types, in presentation order.
STATEMENTS = (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    COMPREHENSIVE_INCOME,
    CASH_FLOW_STATEMENT,
    "Equity Changes",
    "Supplemental Disclosures",
    "Supplemental Cash Flow",
)

# Statements that report totals over a period rather than period-end balances.
FLOW_STATEMENTS = (INCOME_STATEMENT, CASH_FLOW_STATEMENT, COMPREHENSIVE_INCOME)

# Periodic report forms to load, and the suffix that marks an amendment.
PERIODIC_FORMS = ("10-K", "10-Q", "20-F", "40-F")
AMENDMENT_SUFFIX = "/A"

# Filing types for line items that were scraped or derived from other items rather than filed.
SOURCE_SCRAPED = "Scraped-JSON"
SOURCE_DERIVED_Q4 = "Derived-Q4"
SOURCE_DERIVED_FY = "Derived-FY"
SOURCE_DERIVED_Q4_BALANCE = "Derived-Q4-BS"
SOURCE_DERIVED_FY_BALANCE = "Derived-FY-BS"
SOURCE_DERIVED_SUBTOTAL = "Derived-Calc"
SOURCE_DERIVED_RATIO = "Derived-Ratio"

UNIT_USD = "USD"
UNIT_SHARES = "SHARES"


def is_flow_statement(statement_type: Column) -> Column:
    """Return whether the statement type reports totals over a period."""
    return statement_type.isin(*FLOW_STATEMENTS)


def is_accepted_form(form: Column) -> Column:
    """Return whether ``form`` is a periodic report or its amendment (case-insensitive)."""
    amendments = [name + AMENDMENT_SUFFIX for name in PERIODIC_FORMS]
    return upper(form).isin(*PERIODIC_FORMS, *amendments)


def is_amendment(form: Column) -> Column:
    """Return whether ``form`` amends an earlier filing (case-insensitive)."""
    return upper(form).endswith(AMENDMENT_SUFFIX)
