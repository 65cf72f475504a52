"""Rate card text to numbers.

Rates are kept as sheet text such as '12,500'.  A rate reads as a whole
number after its thousands commas are removed and its edge spaces trimmed,
when what is left is an optional minus and digits; anything else ('12.500',
'1,200.50', 'Rp 9,000', '') is unreadable and becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"


def strip_separators(text: Column) -> Column:
    """Remove thousands commas, then trim edge spaces."""
    return F.trim(F.regexp_replace(text, ",", ""))


def parse_rate(text: Column) -> Column:
    """Rate text as bigint, null when unreadable."""
    cleaned = strip_separators(text)
    return F.when(cleaned.rlike(WHOLE_NUMBER), cleaned.try_cast("bigint"))
