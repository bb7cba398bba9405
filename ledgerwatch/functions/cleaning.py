"""Column expressions for cleaning dirty source text.

All of them are built-in Spark expressions (no Python per row), safe under ANSI mode: unreadable text becomes
NULL through the try_* functions instead of failing the job.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def standardise(col: str | Column, mapping: dict[str, str]) -> Column:
    """Map lower(trim(value)) through `mapping`; an unmapped value is returned exactly as it came, NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, F.lower(F.trim(c))), c)


def parse_date(col: str | Column) -> Column:
    """Parse a date typed as yyyy-MM-dd, or day first as d/M/yyyy or d-M-yyyy; anything else is NULL.

    The shape is checked by pattern first so only one strict format is tried per value; impossible calendar
    dates (31/02/2025, 1985-13-45, 00/00/0000) come out NULL.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return (
        F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "d/M/yyyy"))
        .when(c.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"), F.try_to_date(c, "d-M-yyyy"))
    )


def parse_failed(raw: str | Column, parsed: Column) -> Column:
    """True when there was a value but it could not be read."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return r.isNotNull() & parsed.isNull()


def money_number(col: str | Column) -> Column:
    """Read money text as a number: drop the literal 'Rs.', then every character but digits, '.' and '-'."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(F.replace(c, F.lit("Rs."), F.lit("")), r"[^0-9.\-]", "")
    return _try_double(digits)


def _try_double(c: Column) -> Column:
    # A number is an optional sign, digits with at most one decimal point; anything else is unreadable.
    return F.when(c.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), c.try_cast("double"))


def clean_money(col: str | Column, cap: float) -> tuple[Column, Column]:
    """(amount as decimal(12,2), flag): unreadable, negative or above `cap` give NULL with flag true; missing text
    gives NULL with flag false."""
    c = F.col(col) if isinstance(col, str) else col
    value = money_number(c)
    ok = value.isNotNull() & (value >= 0) & (value <= cap)
    amount = F.when(ok, value.cast("decimal(12,2)"))
    flag = c.isNotNull() & ~F.coalesce(ok, F.lit(False))
    return amount, flag


def flag_list(flags: list[str]) -> Column:
    """Names of the true flags in the listed order; an empty array when none is true."""
    return F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in flags]))


def text_flag_list(col: str | Column) -> Column:
    """Parse a flag list stored as text ('[a, b]' or 'a, b') into an array of trimmed, non-empty names."""
    c = F.col(col) if isinstance(col, str) else col
    items = F.split(F.regexp_replace(c, r"[\[\]']", ""), ",")
    return F.coalesce(F.filter(F.transform(items, lambda x: F.trim(x)), lambda x: x != ""), F.array().cast("array<string>"))
