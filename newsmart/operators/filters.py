"""Leave out rows that cannot find a partner before a join ships them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the map that every task gets, 64 in a row.
MAP_BITS = 1 << 26


def possible_matches(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among ``keys``, a table of one column of the same type.

    No match is lost. The keys are noted in a bit map of bounded size, so a few
    other rows come through, and more of them the fuller the map is.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(MAP_BITS))
    word = lambda s: F.shiftright(s, 6)
    bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("bigint"), (s % 64).cast("int"))
    key = F.col(f"`{keys.columns[0]}`")
    noted = keys.where(key.isNotNull()).select(slot(key).alias("slot")).groupBy(word(F.col("slot")).alias("noted word")).agg(F.bit_or(bit(F.col("slot"))).alias("noted bits"))
    own = slot(F.col(f"`{column}`"))
    return rows.join(F.broadcast(noted), (word(own) == F.col("noted word")) & (F.col("noted bits").bitwiseAND(bit(own)) != 0), "left_semi")
