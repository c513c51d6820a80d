"""Shared window specifications.

Every ordered window is partitioned by segment. A segment's rows are bounded by
its calendar (one row per day), so a window never gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec

SEGMENT_KEYS = ["language", "media", "location", "level"]


def by_key(table: DataFrame) -> DataFrame:
    """``table`` for a join with another that grows as it does: both are dealt out by the join's keys.

    Spark guesses a table's size from its files or its source, far below that of the rows unpacked or spread over days. A
    join left to that guess may gather the whole table on the driver to broadcast it.
    """
    return table.hint("merge")


def by_segment() -> WindowSpec:
    return Window.partitionBy(*SEGMENT_KEYS)


def segment_by_date() -> WindowSpec:
    return Window.partitionBy(*SEGMENT_KEYS).orderBy("date")
