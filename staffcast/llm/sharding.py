"""Dealing documents into shards of nearly equal size, by sampled splitters.

Documents are ordered by a key, so that those with equal keys, such as copies of one text, stand together. A sample in which a
document counts by its size gives the quantiles of the key; these split the documents into ranges of about equal size, each
sorted by one task. A key too large for a range appears among the splitters several times, and its documents are spread over
all the ranges between. Running sums of the ranges' sizes then tell each document's shard and place exactly, and a range that
crosses the end of a shard is divided there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.text import read_documents
from staffcast.session import stored

SHARDS = 8
#: Bytes of text in one range, and documents drawn for each range; at 100 TB the sample has about six million keys.
RANGE_BYTES, DRAWS = 256 << 20, 16
SEED = 7


def text_bytes(text: str = "text") -> Column:
    """What a document adds to a shard: its UTF-8 bytes, and one for the row itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def splitters(sizes: DataFrame, ranges: int) -> list[int]:
    """``ranges - 1`` keys at the quantiles of the total size, with repeats; ``sizes`` has columns key and size."""
    total = sizes.agg(F.sum("size")).first()[0]
    if not total or ranges < 2:
        return []
    expected = F.col("size") * (ranges * DRAWS / total)  # certain for the largest documents, which then weigh more
    drawn = sizes.where(F.rand(SEED) < expected).select("key", F.greatest(expected, F.lit(1.0)).alias("weight")).toPandas().sort_values("key")
    if drawn.empty:
        return []
    weight = drawn["weight"].to_numpy().cumsum()
    at = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return drawn["key"].to_numpy()[at].tolist()


def _below(keys: list[int], compare: str) -> str:
    """SQL for the number of splitters below ``key``, by halving."""
    halves = [1 << bit for bit in reversed(range(len(keys).bit_length()))]
    held = f"cast(split('{','.join(map(str, keys))}', ',') as array<bigint>)"
    return f"aggregate(array({', '.join(map(str, halves))}), 0, (at, half) -> if(try_element_at({held}, at + half) {compare} key, at + half, at))"


def range_of(keys: list[int], row: str) -> Column:
    """The range of a document by its ``key``; documents of a key that fills several ranges are dealt among them by ``row``."""
    if not keys:
        return F.lit(0)
    first, last = _below(keys, "<"), _below(keys, "<=")
    return F.expr(f"if({last} - {first} > 1, {first} + 1 + int(pmod(xxhash64({row}), {last} - {first})), {last})")


def sharded(docs: DataFrame, shards: int = SHARDS, key: Column | None = None) -> DataFrame:
    """All documents with all their columns, and ``shard`` and ``slot``, their place in it from 0.

    ``key`` is a long to order documents by; left out, it is a hash of the text, so equal texts are neighbours. The size of
    a shard differs from the mean by less than one document. A null text counts as an empty one; repeated rows are documents
    of their own.
    """
    spark = docs.sparkSession
    key = F.xxhash64("text") if key is None else key
    sizes = stored(docs.select(key.alias("key"), text_bytes().alias("size")), "sharding")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    # Several ranges for each task even out the load.
    ranges = max(-(-total // RANGE_BYTES), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"), text_bytes().alias("size"), F.monotonically_increasing_id().alias("row"))
    keyed = keyed.withColumn("range", range_of(splitters(sizes, ranges), "row"))
    upto = Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    dealt = stored(keyed.withColumns({"bytes": F.sum("size").over(upto), "rows": F.count("*").over(upto)}).drop("key", "row"), "sharding")

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = dealt.groupBy("range").agg(F.max("bytes").alias("b"), F.max("rows").alias("r"))
    before = before.select("range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in "br"))
    start = F.col("bytes") - F.col("size") + F.col("b")
    placed = dealt.join(before, "range").withColumns({"shard": F.floor(start * shards / F.lit(total)).cast("int"), "index": F.col("rows") + F.col("r") - 1})
    firsts = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("doc.*", "shard", (F.col("index") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of the text that came along."""
    found = sharded(read_documents(spark, folder))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return found.select("doc_id", text_bytes().alias("size"), checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
