"""A join of rows to one row for each of their groups, safe for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest groups, which are broadcast. Any other group has less than this fraction of all rows.
LARGEST = 4096


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of the row of ``groups`` that has their ``key``, null where there is none.

    ``groups`` has each key once, with the number of its rows in ``size``. Its columns must be of bounded
    length, as the ``LARGEST`` groups are broadcast; their rows are then dealt out by a hash of the whole row,
    so that no task gets more than a small part of a group that holds a third of all rows.
    """
    names = [c for c in groups.columns if c != key]
    found = F.struct(*names)
    largest = groups.orderBy(F.desc(size), key).limit(LARGEST).select(F.col(key).alias("large_key"), found.alias("large"))
    marked = rows.join(F.broadcast(largest), F.col(key) == F.col("large_key"), "left").drop("large_key")
    spread: Column = F.xxhash64(*(F.col(c) for c in rows.columns))
    marked = marked.select(
        "*", F.when(F.col("large").isNull(), F.col(key)).alias("open_key"), F.when(F.col("large").isNotNull(), spread).alias("spread")
    )
    others = groups.select(F.col(key).alias("open_key"), F.lit(None).cast("long").alias("spread"), found.alias("small"))
    same = [marked[c].eqNullSafe(others[c]) for c in ("open_key", "spread")]
    both = marked.join(others, same, "left")
    group = F.coalesce("large", "small")
    return both.select(*rows.columns, *(group[c].alias(c) for c in names))
