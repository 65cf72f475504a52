"""Column expressions for words and spans of whole texts, all evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column | str) -> Column:
    """Words of a text in order; none for null, empty and blank texts."""
    trimmed = F.btrim(whole(text), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def word_count(text: Column | str) -> Column:
    """Number of words of a text, as a long."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def spans(text: Column, values: Column, pattern: Column | str) -> Column:
    """Place of every match of `pattern`, whose matched strings are `values`.

    Returns array<struct<start, end, value>> in code points, end exclusive.
    The pieces between the matches give the distances, so the text is scanned
    twice and never copied per match.
    """
    kind = "array<struct<start:int,end:int,value:string>>"
    gaps = F.split(text, pattern, -1)

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    matches = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(values)).alias("gap"), values.alias("value"))
    none = F.array().cast(kind)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.size(values) == 0, none).otherwise(F.aggregate(matches, start, place, lambda s: s["found"]))
