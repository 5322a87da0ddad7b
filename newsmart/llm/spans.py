"""Where a pattern matches in a text, with built-in SQL functions only.

Spark returns the matches of a pattern and the pieces between them, but no
positions. A match starts where the pieces and matches before it end, so the
positions are running sums over one row per match: linear in the number of
matches however many a text has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, even where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: Column, details: Callable[[Column, Column], list[Column]], size: Callable[[Column], Column] = F.length) -> Column:
    """One struct per match: its number ``i``, the ``gap`` before it, its ``size`` and what ``details(match, piece before)`` adds.

    ``size`` measures texts: in characters, or in any unit that adds up.
    """

    def between(pieces: Column) -> Column:
        one = lambda match, i: F.struct(
            i.alias("i"), size(F.get(pieces, i)).alias("gap"), size(match).alias("size"), *details(match, F.get(pieces, i))
        )
        return F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), one)

    return bound(F.split(text, pattern, -1), between)


def placed(rows: DataFrame, *pattern_of: str) -> DataFrame:
    """Rows of exploded ``matches`` with ``start`` and ``end`` (exclusive) in place of the gaps; ``pattern_of`` names the text and pattern of a row."""
    before = Window.partitionBy(*pattern_of).orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return rows.withColumn("end", end.cast("bigint")).withColumn("start", F.col("end") - F.col("size")).drop("i", "gap", "size")
