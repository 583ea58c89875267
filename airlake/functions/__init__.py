"""Column expressions used across the jobs; all run inside the JVM."""

from airlake.functions.text import (
    co2_excess,
    is_uuid,
    normalize_header,
    site_matches,
    to_number,
    too_long,
)
from airlake.functions.time import (
    LONDON,
    bad_uk_date,
    day_prefix,
    floor_hour,
    floor_minute,
    has_offset,
    is_blank,
    local_day,
    local_time,
    parse_instant,
    try_parse_instant,
    try_uk_date,
    uk_date_to_instant,
    utc_day,
    window_key,
)

__all__ = [
    "LONDON",
    "bad_uk_date",
    "co2_excess",
    "day_prefix",
    "floor_hour",
    "floor_minute",
    "has_offset",
    "is_blank",
    "is_uuid",
    "local_day",
    "local_time",
    "normalize_header",
    "parse_instant",
    "site_matches",
    "to_number",
    "too_long",
    "try_parse_instant",
    "try_uk_date",
    "uk_date_to_instant",
    "utc_day",
    "window_key",
]
