"""Column expressions that turn raw feed text into typed values.

Each helper writes its expression as Spark SQL text and returns one ``Column``:
the expression runs inside whole-stage codegen, never calls Python per row,
and costs the driver a single round trip to build. Unparseable text becomes
NULL rather than raising, which keeps ANSI mode happy. Arguments are column
names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after cleaning: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# ISO day, as written by the feeds' newer exports.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Day-first day, optionally followed by a clock time that is ignored.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2})?$"
# ISO day with an optional time part (planner header cells).
ISO_DAY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"
# Month-first day (planner header cells typed by hand).
MONTH_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ref(c: str) -> str:
    """A column name as a SQL reference; other SQL text is used as is."""
    return f"`{c}`" if c.replace("_", "").isalnum() else c


def decimal_sql(text: str) -> str:
    """SQL: already-cleaned text as a double when it is a plain decimal number."""
    t = f"trim({text})"
    return f"CASE WHEN {t} RLIKE {_lit(DECIMAL_PATTERN)} THEN try_cast({t} AS DOUBLE) END"


def number_sql(c: str, percent: bool = False) -> str:
    value = decimal_sql(f"regexp_replace({_ref(c)}, '[,%]', '')")
    return f"({value}) / 100.0D" if percent else value


def share_sql(c: str, strip_commas: bool = False) -> str:
    text = f"trim({_ref(c)})"
    if strip_commas:
        text = f"regexp_replace({text}, ',', '')"
    return (
        f"CASE WHEN contains({text}, '%') THEN ({decimal_sql(f'substring_index({text}, {_lit(chr(37))}, 1)')}) / 100.0D"
        f" ELSE {decimal_sql(text)} END"
    )


def feed_date_sql(c: str) -> str:
    t = f"trim({_ref(c)})"
    return (
        f"CASE WHEN {t} RLIKE {_lit(ISO_DAY_PATTERN)} THEN try_to_date({t}, 'yyyy-MM-dd')"
        f" WHEN {t} RLIKE {_lit(DAY_FIRST_PATTERN)} THEN try_to_date(substring({t}, 1, 10), 'dd/MM/yyyy') END"
    )


def week_header_sql(c: str) -> str:
    t = f"trim({_ref(c)})"
    return (
        f"CASE WHEN {t} RLIKE {_lit(ISO_DAY_TIME_PATTERN)} THEN try_to_date(substring({t}, 1, 10), 'yyyy-MM-dd')"
        f" WHEN {t} RLIKE {_lit(MONTH_FIRST_PATTERN)} THEN try_to_date({t}, 'MM/dd/yyyy') END"
    )


def parse_number(c: str, percent: bool = False) -> Column:
    """Strip every ``,`` and ``%``, trim and parse; bad text is NULL.

    ``percent=True`` divides by 100, for measures stored as ``91%`` meaning 0.91.
    """
    return F.expr(number_sql(c, percent))


def parse_share(c: str, strip_commas: bool = False) -> Column:
    """Read a share written either as a percent (``82.5%``) or a fraction (``0.825``)."""
    return F.expr(share_sql(c, strip_commas))


def parse_feed_date(c: str) -> Column:
    """Parse a feed day: ISO ``yyyy-MM-dd`` or day-first ``dd/MM/yyyy[ HH:mm]``.

    Impossible days (``32/13/2024``) and any other text give NULL.
    """
    return F.expr(feed_date_sql(c))


def parse_week_header(c: str) -> Column:
    """Parse a planner ``Week Of:`` cell: ISO with an optional time, or month-first."""
    return F.expr(week_header_sql(c))


def norm_language(c: str) -> Column:
    """Language key: trimmed and upper-cased, so ``' Spanish'`` equals ``SPANISH``."""
    return F.expr(f"upper(trim({_ref(c)}))")


def language_code(c: str) -> Column:
    """Three-letter code of a language name: first three characters with spaces removed."""
    return F.expr(f"upper(substring(replace({_ref(c)}, ' ', ''), 1, 3))")


def sunday_week(c: str) -> Column:
    """The Sunday on or before a date."""
    return F.expr(f"date_sub({_ref(c)}, dayofweek({_ref(c)}) - 1)")


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a NULL operand or a zero divisor."""
    return F.try_divide(num, F.when(den != 0, den))


def utc_date(ts: str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.expr(f"to_date(convert_timezone(current_timezone(), 'UTC', CAST({_ref(ts)} AS TIMESTAMP_NTZ)))")


def classify_level(c: str) -> Column:
    """``L3``, ``L4`` or ``L5``: the first one the text contains, ignoring case; else ``Other``."""
    t = f"upper({_ref(c)})"
    return F.expr(
        f"CASE WHEN contains({t}, 'L3') THEN 'L3' WHEN contains({t}, 'L4') THEN 'L4' "
        f"WHEN contains({t}, 'L5') THEN 'L5' ELSE 'Other' END"
    )


def parse_level_location(c: str) -> tuple[Column, Column]:
    """Level and location of an assumption label such as ``USD OCC Assumptions (L4):``.

    Level is the text in the first parentheses when it is L3, L4 or L5; location
    is ``USD`` if the label contains it, else ``Global`` if it contains that,
    else NULL. Without parentheses both are NULL.
    """
    ref = _ref(c)
    inside = f"regexp_extract({ref}, '[(]([^)]*)[)]', 1)"
    has_parens = f"{ref} RLIKE '[(][^)]*[)]'"
    level = F.expr(f"CASE WHEN {has_parens} AND {inside} IN ('L3', 'L4', 'L5') THEN {inside} END")
    location = F.expr(
        f"CASE WHEN NOT ({has_parens}) THEN NULL WHEN contains({ref}, 'USD') THEN 'USD' "
        f"WHEN contains({ref}, 'Global') THEN 'Global' END"
    )
    return level, location
