"""Native column expressions (scalar functions)."""

from paddock.functions.scalars import (
    MISSING_TOKEN,
    calendar_parts,
    composite_key,
    decimal_text,
    format_duration,
    full_name,
    id_number,
    integer_text,
    iso_date,
    month_start,
    naive_timestamp,
    parse_duration,
    parse_year_month,
    shift_days,
    year_month_text,
)

__all__ = [
    "MISSING_TOKEN",
    "calendar_parts",
    "composite_key",
    "decimal_text",
    "format_duration",
    "full_name",
    "id_number",
    "integer_text",
    "iso_date",
    "month_start",
    "naive_timestamp",
    "parse_duration",
    "parse_year_month",
    "shift_days",
    "year_month_text",
]
