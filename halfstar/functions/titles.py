"""Features read from a catalog title by character position.

A title is written ``Name (year)``. Like the analysis this library follows,
the year and the name are cut by position, not by pattern, so a title without
a year or with trailing spaces gives odd values; ``operators.quality`` flags
such titles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.text import INTEGER_TEXT


def release_year(title: Column) -> Column:
    """The four characters before the last one, trimmed, as an integer.

    Null when the title is shorter than five characters or those characters
    are not a decimal integer. Lengths count Unicode code points.
    """
    four = F.trim(F.substring(title, -5, 4))
    return F.when((F.char_length(title) >= 5) & four.rlike(INTEGER_TEXT), four.try_cast("int"))


def title_name(title: Column) -> Column:
    """The title without its last seven characters; '' when it has seven or fewer."""
    return F.left(title, F.greatest(F.char_length(title) - 7, F.lit(0)))
