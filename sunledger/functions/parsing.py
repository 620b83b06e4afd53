"""Column expressions that turn raw text fields into typed values.

Every raw field arrives as text exactly as read from the station files: padded with spaces, now
and then with a tab, sometimes junk. These parsers never raise, whatever the ANSI setting of the
session: text that does not have the expected shape gives null. They compile to built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions._col import as_col

# Characters removed from both ends of a raw field.
WHITESPACE = " \t"

# Shapes of raw text that each parser accepts (Java regular expressions, ASCII digits only).
ID_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
COMPACT_DAY_PATTERN = r"^[0-9]{8}\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Signed degrees, minutes and seconds, such as +50:53:59 or -004:29:49.
DMS_PATTERN = r"^([+-])([0-9]+):([0-9]{2}):([0-9]{2})\z"


def trim_ws(c) -> Column:
    """Remove spaces and tabs from both ends of a text column."""
    # Hardly any field has a tab, and removing just spaces takes a fraction of the time.
    text = as_col(c)
    return F.when(text.contains("\t"), F.btrim(text, F.lit(WHITESPACE))).otherwise(F.trim(text))


def _plain_whole(text: Column) -> tuple[Column, Column]:
    """A bigint, and whether ``text`` is just how that number is written.

    Most fields are, and this costs a fraction of matching a pattern.
    """
    value = text.try_cast("bigint")
    return value, value.cast("string") == text


def parse_id(c) -> Column:
    """Parse an id or code field to bigint.

    After trimming spaces and tabs, the text must be an optional minus and ASCII digits,
    optionally followed by a dot and digits, which are dropped (``-1.9`` gives -1). Anything
    else, and values out of the bigint range, give null.
    """
    # One match both checks the shape and takes the whole part; no match gives '' and so null.
    t = trim_ws(c)
    whole = F.regexp_extract(t, ID_PATTERN.replace("^-?[0-9]+", "^(-?[0-9]+)"), 1)
    plain, is_plain = _plain_whole(t)
    return F.when(is_plain, plain).otherwise(whole.try_cast("bigint"))


def parse_decimal(c) -> Column:
    """Parse a measured value to double: a finite decimal number after trimming, else null."""
    t = trim_ws(c)
    v = t.try_cast("double")
    plain, is_plain = _plain_whole(t)
    return F.when(is_plain, plain.cast("double")).when(
        t.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_compact_date(c) -> Column:
    """Parse ``yyyyMMdd`` text to a date; null unless eight ASCII digits form a real day."""
    t = trim_ws(c)
    # Year 0000 does not exist in the calendar, though the date parser would accept it.
    real = t.rlike(COMPACT_DAY_PATTERN) & ~t.startswith("0000")
    # Casting takes half the time of parsing with a format.
    day = F.concat_ws("-", t.substr(1, 4), t.substr(5, 2), t.substr(7, 2))
    return F.when(real, day.try_cast("date"))


def parse_whole_in_range(c, low: int, high: int) -> Column:
    """Parse trimmed text as a whole number from ``low`` to ``high``, else null (e.g. heights)."""
    t = trim_ws(c)
    v = t.try_cast("bigint")
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN) & v.between(low, high), v)


def parse_dms(c, max_degrees: int, degree_digits: int | None = None) -> Column:
    """Parse signed ``D:MM:SS`` text to decimal degrees.

    The sign is required, minutes and seconds are two digits under 60, and degrees must not
    exceed ``max_degrees`` (90 for latitude, 180 for longitude). ``degree_digits`` demands an
    exact width for the degrees (2 for latitude, 3 for longitude in the catalog layout).
    Anything else gives null.
    """
    t = trim_ws(c)
    pattern = DMS_PATTERN if degree_digits is None else DMS_PATTERN.replace(
        "([0-9]+)", "([0-9]{%d})" % degree_digits)
    sign = F.when(F.regexp_extract(t, pattern, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    deg = F.regexp_extract(t, pattern, 2).try_cast("double")
    mins = F.regexp_extract(t, pattern, 3).try_cast("double")
    secs = F.regexp_extract(t, pattern, 4).try_cast("double")
    ok = t.rlike(pattern) & (deg <= max_degrees) & (mins < 60) & (secs < 60)
    return F.when(ok, sign * (deg + mins / 60.0 + secs / 3600.0))


def strip_spaces(c) -> Column:
    """Remove every space character, inner ones included; tabs stay."""
    return F.replace(as_col(c), F.lit(" "), F.lit(""))


def keep_numeric_chars(c) -> Column:
    """Keep only ASCII digits, minus signs and dots, in order; null stays null."""
    return F.regexp_replace(as_col(c).cast("string"), r"[^0-9.\-]", "")


def blank_to_null(c) -> Column:
    """Turn an empty string into null."""
    col = as_col(c)
    return F.when(col != "", col)


def cast_numeric(df, types: dict):
    """Convert text columns to ``bigint`` or ``double`` with the parsers above, in one select."""
    parsers = {"bigint": parse_id, "long": parse_id, "double": parse_decimal}
    return df.withColumns({name: parsers[t](name) for name, t in types.items()})


def keep_numeric_chars_all(df, cols=None):
    """Apply :func:`keep_numeric_chars` to ``cols`` (default: every column), in one select."""
    targets = set(df.columns if cols is None else cols)
    return df.select(*[keep_numeric_chars(c).alias(c) if c in targets else F.col(c)
                       for c in df.columns])
