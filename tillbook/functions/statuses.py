"""The four canonical order statuses and their aliases."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal
from tillbook.functions.text import normalize_text

COMPLETED = "completed"
CANCELLED = "cancelled"
REFUNDED = "refunded"
PENDING = "pending"

# Maps each canonical status to its stripped, lower-case aliases.
STATUS_ALIASES = {
    COMPLETED: ("complete", "completed", "done"),
    CANCELLED: ("cancelled", "canceled"),
    REFUNDED: ("refund", "refunded"),
    PENDING: ("pending", "in progress", "processing", "on hold"),
}


def known_status(
    text: Column, spellings: Mapping[str, Sequence[str]] = STATUS_ALIASES
) -> Column:
    """Map the text to its canonical status, or null if it is not recognised."""
    status_by_alias = {
        alias: status
        for status, aliases in spellings.items()
        for alias in (status, *aliases)
    }
    mapped_status = F.try_element_at(
        collection_literal(status_by_alias, "map<string,string>"), normalize_text(text)
    )
    # Fast path: most rows already have a canonical status and need no normalisation.
    return F.when(text.isin(*spellings), text).otherwise(mapped_status)


def normalize_status(
    text: Column, spellings: Mapping[str, Sequence[str]] = STATUS_ALIASES
) -> Column:
    """Map the text to its canonical status, defaulting to pending if it is missing or unknown."""
    return F.coalesce(known_status(text, spellings), F.lit(PENDING))


def is_completed() -> Column:
    """Return true for clean orders that count as revenue."""
    return F.col("status") == COMPLETED


def is_cancelled_or_refunded() -> Column:
    """Return true for clean orders that were cancelled or refunded."""
    return F.col("status").isin(CANCELLED, REFUNDED)
