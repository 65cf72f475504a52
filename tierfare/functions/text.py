"""Text helpers: lane keys and folded spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lane_key(origin: Column, destination: Column) -> Column:
    """Origin immediately followed by destination; null if either is null."""
    return F.concat(origin, destination)


def fold_text(text: Column) -> Column:
    """Trim edge white space, collapse inner runs to one space, lower-case.

    White space is Unicode white space (no-break and wide spaces included),
    so a city typed with a no-break space folds like one typed with a space.
    """
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))
