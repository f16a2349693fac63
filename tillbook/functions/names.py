"""Normalise personal names and email addresses for record matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text

# Maps accented lower-case Latin, Greek and Cyrillic letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def name_words(name: Column) -> Column:
    """Tokenise a name into lower-case, unaccented words, given name first.

    ``Family, Given`` is reordered. Quoted nicknames and care-of suffixes are removed.
    """
    unaccented = F.translate(
        normalize_text(name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    cleaned = F.regexp_replace(unaccented, r"""\p{M}|'|"[^"]*"|\bc/o\b.*""", "")
    reordered = F.regexp_replace(cleaned, r"\A([^,]*+),([^,]*+)\z", "$2 $1")
    return F.regexp_extract_all(reordered, F.lit(r"\p{L}+"), 0)


def mailbox_ending(email: Column, length: int = 6) -> Column:
    """Return the alphanumeric suffix of the email's local part, or null if the suffix has no digit.

    People tend to keep the same number when they change provider, as in ``j.smith84`` and
    ``john_smith84``. A suffix without digits only repeats the name.
    """
    local_part = F.regexp_replace(
        F.substring_index(email, "@", 1), r"\+.*|[^\p{L}\d]", ""
    )
    suffix = F.right(local_part, F.lit(length))
    return F.when(suffix.rlike(r"\d"), suffix)
