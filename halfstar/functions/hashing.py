"""The hash that orders rows for the repeatable stratified splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_stars(rating: Column) -> Column:
    """The integer part of rating * 2, so that both 4 and 4.0 hash alike."""
    return (rating * 2).try_cast("bigint")


def hash_text(tag: str, seed: int, *parts: Column) -> Column:
    """``tag:seed:part1:...``; null parts are left out with their separator."""
    return F.concat_ws(":", F.lit(tag), F.lit(str(seed)), *[p.cast("string") for p in parts])


def split_hash(tag: str, seed: int, *parts: Column) -> Column:
    """Lowercase hex MD5 of ``hash_text``."""
    return F.md5(hash_text(tag, seed, *parts))
