"""String expressions for '::'-delimited rating and catalog lines.

All of them are native Spark expressions, so they run inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of numbers, as full-string regular expressions.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
POSITIVE_INTEGER_TEXT = r"\A[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

DELIMITER = "::"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of the line."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.char_length(line) - 1)).otherwise(line)


def replace_delimiter(line: Column, by: str = "\t") -> Column:
    """Replace each non-overlapping '::', scanning left to right."""
    return F.replace(line, F.lit(DELIMITER), F.lit(by))


def split_fields(line: Column, limit: int = -1) -> Column:
    """Split on '::'; with ``limit`` n the last field keeps the remainder."""
    return F.split(line, DELIMITER, limit)


def field(fields: Column, i: int, missing: str | None = None) -> Column:
    """The i-th (0-based) field, or ``missing`` when there are fewer fields."""
    value = F.get(fields, i)
    return value if missing is None else F.coalesce(value, F.lit(missing))


def parse_integer(text: Column, pattern: str = INTEGER_TEXT) -> Column:
    """Space-trimmed text read as a 64-bit integer; null unless it matches."""
    t = F.trim(text)
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def parse_decimal(text: Column, pattern: str = DECIMAL_TEXT) -> Column:
    """Space-trimmed text read as a double; null unless it matches."""
    t = F.trim(text)
    return F.when(t.rlike(pattern), t.try_cast("double"))
