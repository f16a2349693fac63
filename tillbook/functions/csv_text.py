"""Parse CSV text stored in a string column.

Spark's CSV reader requires a common header and does not report field counts per record, so files
stored as column values, each with its own header, are parsed with regular expressions. All
quantifiers are possessive, giving linear time and constant stack depth for fields of any length.
An unterminated quote is treated as a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_EMPTY_LINES = r"(?:\r?\n)*+"
_RECORD = rf"{_BYTE_ORDER_MARK}{_EMPTY_LINES}({_FIELD}(?:,{_FIELD})*+)"


def first_record(text: Column) -> Column:
    """Return the first record without parsing the rest, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 1)


def split_records(text: Column) -> Column:
    """Split text into records, header included. Keep quoted line breaks and skip empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")


def ends_inside_quotes(line: Column) -> Column:
    """Return true if the record starting on this line has a quoted field continuing on the next."""
    closed_field = rf'(?:{_QUOTED}|(?!"))[^,]*+'
    return line.contains('"') & ~line.rlike(rf"\A{closed_field}(?:,{closed_field})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.like('"%"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
