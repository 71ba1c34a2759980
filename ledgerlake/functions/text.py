"""Normalization of line item titles, CIKs and identifiers."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    trim,
)

CIK_LENGTH = 10

# Regex replacements, applied in order, that normalize spelling variants of lowercase titles.
TITLE_REWRITES = (
    (r"\([^)]*\)", ""),
    (r"&", "and"),
    (r"(?U)[^\p{L}\p{N}_\s/-]", ""),
    (r"(?U)[\s/-]+", " "),
)


def normal_name(title: Column) -> Column:
    """Lowercase a title and strip parenthesized text, punctuation and extra whitespace."""
    name = lower(title)
    for pattern, replacement in TITLE_REWRITES:
        name = regexp_replace(name, pattern, replacement)
    return trim(name)


def pad_cik(raw: Column) -> Column:
    """Strip a spreadsheet-style trailing '.0' from a CIK and zero-pad it without truncating."""
    digits = regexp_replace(raw, r"\.0\z", "")
    return lpad(digits, greatest(length(digits), lit(CIK_LENGTH)), "0")


def is_valid_cik(code: Column) -> Column:
    """Return whether a padded CIK is exactly ten ASCII digits; false for null."""
    return coalesce(code.rlike(rf"\A[0-9]{{{CIK_LENGTH}}}\z"), lit(False))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array of any length, sent to Spark as a single JSON literal."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def clean_identifier(name: str) -> str:
    """Normalize a table or column name to lowercase ASCII words joined by underscores."""
    return "_".join(re.findall(r"[a-z0-9]+", name.lower()))


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def distinct_column_names(names: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map names found in the data to column names that stay unique after ``clean_identifier``."""
    used = {clean_identifier(name) for name in taken} | {""}
    columns = {}
    for name in names:
        column, suffix = name, 1
        while clean_identifier(column) in used:
            suffix += 1
            column = f"{name}_{suffix}"
        used.add(clean_identifier(column))
        columns[name] = column
    return columns
