"""Column expressions used by the warehouse builders and the reports.

Every function here returns a native Spark ``Column``: no Python runs per row,
so all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the results feed writes for a missing value.
MISSING_TOKEN = "\\N"

# Accepted schedule text: a date, optionally followed by 'T' or a space, a time
# of day with an optional fraction, and an optional 'Z' or +hh:mm / -hh:mm offset.
_WALL_CLOCK = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?\z"
)
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(surname: Column | str, forename: Column | str) -> Column:
    """``Surname, Forename``; NULL when either part is NULL (no skipping)."""
    return F.concat(_col(surname), F.lit(", "), _col(forename))


def composite_key(*cols: Column | str) -> Column:
    """Concatenate ids without a separator, a missing part written ``nan``.

    The result is not unique and must never be used as a join or dedup key.
    """
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit("nan")) for c in cols])


def id_number(c: Column | str) -> Column:
    """The first run of digits inside an id as a long; NULL when there is none."""
    digits = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional sign followed by digits."""
    return _col(c).rlike(_INTEGER)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain or scientific decimal number."""
    return _col(c).rlike(_DECIMAL)


def integer_text(c: Column | str) -> Column:
    """Text to long, NULL unless the text is an optional sign and digits ('44.0' is NULL)."""
    c = _col(c)
    return F.when(is_integer_text(c), F.trim(c).try_cast("long"))


def decimal_text(c: Column | str) -> Column:
    """Text to double, NULL unless the text is a decimal number."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def naive_timestamp(c: Column | str) -> Column:
    """Schedule text to a wall-clock ``timestamp_ntz``.

    The date and time written in the text are kept; a trailing ``Z`` or offset is
    dropped, never applied. A date alone means midnight. Any other text is NULL.
    """
    c = _col(c)
    day = F.regexp_extract(c, _WALL_CLOCK, 1)
    clock = F.regexp_extract(c, _WALL_CLOCK, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(c.rlike(_WALL_CLOCK), text.try_cast("timestamp_ntz"))


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; any other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def shift_days(c: Column | str, n: int) -> Column:
    """Add (or subtract) whole days to a timestamp, keeping the time of day."""
    return _col(c) + F.make_dt_interval(F.lit(n))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month")


def calendar_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """(first day of the month, calendar year, month of year 1-12) of a date or timestamp."""
    c = _col(c)
    return month_start(c), F.year(c), F.month(c)


def year_month_text(c: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def parse_year_month(c: Column | str) -> Column:
    """``yyyy-MM`` text to the first day of that month."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}$"), F.concat(c, F.lit("-01")).try_cast("date"))


def parse_duration(c: Column | str) -> Column:
    """Race or gap time text to whole milliseconds.

    With a '+' anywhere, every '+' is removed and the rest split on ':' -- one
    part is seconds, two parts minutes and seconds. Without one, exactly three
    parts are required: hours, minutes and seconds. Anything else is NULL, so
    ``59:01.123``, ``+1 Lap``, ``DNF`` and ``\\N`` are all NULL.
    """
    c = _col(c)
    gap = F.split(F.regexp_replace(c, r"\+", ""), ":")
    plain = F.split(c, ":")

    def seconds(part: Column) -> Column:
        return F.when(is_decimal_text(part), F.trim(part).try_cast("decimal(38,9)"))

    def whole(part: Column) -> Column:
        return F.when(is_integer_text(part), F.trim(part).try_cast("decimal(38,9)"))

    gap_seconds = (
        F.when(F.size(gap) == 1, seconds(gap[0]))
        .when(F.size(gap) == 2, whole(gap[0]) * 60 + seconds(gap[1]))
    )
    plain_seconds = F.when(
        F.size(plain) == 3, whole(plain[0]) * 3600 + whole(plain[1]) * 60 + seconds(plain[2])
    )
    total = F.when(c.contains("+"), gap_seconds).otherwise(plain_seconds)
    return F.round(total * 1000, 0).try_cast("long")


def format_duration(ms: Column | str) -> Column:
    """Milliseconds to ``HH:MM:SS.mmm`` from one hour up, else ``MM:SS.mmm``.

    Exact integer arithmetic (floor division, as for a Python timedelta); NULL in,
    NULL out.
    """
    ms = _col(ms)
    hours = F.floor(ms / 3600000)
    minutes = F.floor(F.pmod(ms, F.lit(3600000)) / 60000)
    secs = F.floor(F.pmod(ms, F.lit(60000)) / 1000)
    frac = F.pmod(ms, F.lit(1000))
    long_form = F.format_string("%02d:%02d:%02d.%03d", hours, minutes, secs, frac)
    short_form = F.format_string("%02d:%02d.%03d", minutes, secs, frac)
    return F.when(ms.isNull(), F.lit(None).cast("string")).when(hours > 0, long_form).otherwise(short_form)
