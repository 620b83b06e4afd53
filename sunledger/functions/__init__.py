"""Column expressions used across the package."""

from sunledger.functions.calendar import (
    SEASONS,
    date_to_utc_midnight,
    days_in_month,
    season_label,
    season_meteorological,
    season_published,
    utc_day,
)
from sunledger.functions.parsing import (
    blank_to_null,
    cast_numeric,
    keep_numeric_chars,
    keep_numeric_chars_all,
    parse_compact_date,
    parse_decimal,
    parse_dms,
    parse_id,
    parse_whole_in_range,
    strip_spaces,
    trim_ws,
)

__all__ = [
    "SEASONS", "date_to_utc_midnight", "days_in_month", "season_label", "season_meteorological",
    "season_published", "utc_day", "blank_to_null", "cast_numeric", "keep_numeric_chars",
    "keep_numeric_chars_all", "parse_compact_date", "parse_decimal", "parse_dms", "parse_id",
    "parse_whole_in_range", "strip_spaces", "trim_ws",
    
]
