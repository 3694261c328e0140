"""Column expressions: text parsing, title features, time features, split hashes."""

from halfstar.functions.hashing import split_hash
from halfstar.functions.text import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    POSITIVE_INTEGER_TEXT,
    field,
    parse_decimal,
    parse_integer,
    replace_delimiter,
    split_fields,
    strip_trailing_cr,
)
from halfstar.functions.time import epoch_to_timestamp, utc_year
from halfstar.functions.titles import release_year, title_name

__all__ = [
    "DECIMAL_TEXT", "INTEGER_TEXT", "POSITIVE_INTEGER_TEXT", "epoch_to_timestamp", "field",
    "parse_decimal", "parse_integer", "release_year", "replace_delimiter", "split_fields",
    "split_hash", "strip_trailing_cr", "title_name", "utc_year",
]
