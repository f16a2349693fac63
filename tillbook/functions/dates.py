"""Mixed-format date parsing, month arithmetic and inactivity checks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import strip

# Supported date formats. When the year is last, slashes mean day-first and dashes mean
# month-first. Y has four digits, M and D one or two.
ISO_FORMAT = "Y-M-D"
ORDER_DATE_FORMATS = ("Y-M-D", "D/M/Y", "M-D-Y")
SIGNUP_DATE_FORMATS = ("Y-M-D", "D/M/Y", "M-D-Y", "Y/M/D")

# A customer is churned after more than this many days without a completed order.
CHURN_DAYS = 90

UNDATED = "undated"

_FIELD_PATTERNS = {"Y": r"(?!0000)\d{4}", "M": r"\d\d?", "D": r"\d\d?"}


def _matches_format(text: Column, fmt: str) -> Column:
    pattern = "".join(_FIELD_PATTERNS.get(symbol, rf"\Q{symbol}\E") for symbol in fmt)
    return text.rlike(rf"\A{pattern}\z")


def _as_iso(text: Column, fmt: str) -> Column:
    if fmt == ISO_FORMAT:
        return text
    separator = fmt[1]
    first = F.substring_index(text, separator, 1)
    last = F.substring_index(text, separator, -1)
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    fields = dict(zip(fmt.split(separator), (first, middle, last), strict=True))
    return F.concat_ws("-", fields["Y"], fields["M"], fields["D"])


def parse_date(text: Column, styles: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Strip the text and parse it with the first matching format; invalid dates become null."""
    return parse_stripped_date(strip(text), styles)


def parse_stripped_date(text: Column, styles: Sequence[str]) -> Column:
    """Like :func:`parse_date`, but takes pre-stripped text, since it is evaluated many times.

    Selecting the format by regex is much cheaper than trying each date parser in turn, because
    every failed attempt raises an exception inside the JVM.
    """
    candidates = [
        F.when(_matches_format(text, fmt), _as_iso(text, fmt)) for fmt in styles
    ]
    return F.coalesce(*candidates).try_cast("date")


def detect_date_format(text: Column, styles: Sequence[str]) -> Column:
    """Return the first format matching the pre-stripped text, even if the date is invalid."""
    return F.coalesce(*[F.when(_matches_format(text, fmt), fmt) for fmt in styles])


def year_month(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def month_number(day: Column) -> Column:
    """Convert a date or timestamp to a month index for month arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` index."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` index as ``YYYY-MM``."""
    return year_month(month_start(month_index))


def or_undated(month: Column) -> Column:
    """Replace a null month with ``undated``."""
    return F.coalesce(month, F.lit(UNDATED))


def is_inactive(last_seen: Column, as_of: Column, days: int = CHURN_DAYS) -> Column:
    """Return true if ``last_seen`` is more than ``days`` before ``as_of``, or either is null."""
    return F.coalesce(F.datediff(as_of, last_seen) > days, F.lit(True))
