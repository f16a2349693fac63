"""String helpers for missing values, whitespace, email addresses and substring search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal

# Strings that represent a missing value in an export. Whitespace-padded variants do not match.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace characters. By default, Spark's ``trim`` removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "Unknown"


def _is_missing_marker(text: Column) -> Column:
    is_short_enough = F.octet_length(text) <= max(map(len, MISSING_MARKERS))
    return is_short_enough & F.array_contains(
        collection_literal(MISSING_MARKERS, "array<string>"), text
    )


def is_missing(text: Column) -> Column:
    """Return true for null or a missing-value marker. The result is never null."""
    return text.isNull() | _is_missing_marker(text)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~_is_missing_marker(text), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace.

    Trimming by a character set is slow, so it is skipped when both ends are visible ASCII.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def normalize_text(text: Column) -> Column:
    """Strip and lower-case the text for comparison."""
    return F.lower(strip(text))


def or_unknown(label: Column) -> Column:
    """Replace a null or empty label with ``Unknown``."""
    return F.when(label != "", label).otherwise(UNKNOWN)


def email_domain(email: Column) -> Column:
    """Return the text after the last ``@``, or null if there is no ``@``."""
    return F.when(email.contains("@"), F.substring_index(email, "@", -1))


def is_valid_email(email: Column) -> Column:
    """Return true if the email's domain contains a dot; null is invalid."""
    return F.coalesce(email_domain(email).contains("."), F.lit(False))


def parse_flag(value: Column) -> Column:
    """Parse a case-insensitive ``true``; all else, including ``yes``, ``1`` and null, is false."""
    return F.lower(value.cast("string")).eqNullSafe("true")


def contains_term(term: str, *columns: Column) -> Column:
    """Return true if any column contains the stripped term as a literal substring, ignoring case.

    Null is treated as an empty string, so a blank term matches every row.
    """
    has_match = F.lit(False)
    for column in columns:
        has_match |= F.lower(F.coalesce(column, F.lit(""))).contains(
            normalize_text(F.lit(term))
        )
    return has_match
