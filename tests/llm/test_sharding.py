import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from staffcast.llm.sharding import document_shards, sharded, text_bytes


def check(rows, shards):
    """Slots are gapless, sizes differ from the mean by less than a document, and copies stay together unless cut by an end."""
    sizes, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size = len((r["text"] or "").encode()) + 1
        sizes[r["shard"]] += size
        slots[r["shard"]].append(r["slot"])
        where[r["text"]].add(r["shard"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(slots) <= set(range(shards))
    largest = max(len((r["text"] or "").encode()) + 1 for r in rows)
    assert all(abs(sizes[s] - sum(sizes.values()) / shards) <= largest for s in range(shards))
    assert sum(len(found) - 1 for found in where.values()) < shards


def test_sizes_and_slots_with_hot_copies_and_odd_rows(spark):
    texts = [f"text {i} " * (i % 40) for i in range(900)] + ["a copy that is everywhere"] * 700 + [None, "", "ü" * 20_000] + [None] * 5
    docs = spark.createDataFrame([(i % 800, t, "clash", "x") for i, t in enumerate(texts)], "doc_id long, text string, size string, shard_key string")
    for shards in (1, 3, 8):
        found = sharded(docs, shards)
        assert found.columns == [*docs.columns, "shard", "slot"]
        rows = [r.asDict() for r in found.collect()]
        assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((i % 800, t) for i, t in enumerate(texts))
        check(rows, shards)
    assert sharded(docs.limit(0)).count() == 0


def test_a_given_key_orders_the_shards(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sharded(docs, 4, F.col("doc_id")).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in rows] == list(range(5000))


def test_sample_documents(spark, folder):
    texts = dict(tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = [r.asDict() for r in document_shards(spark, folder).collect()]
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    check([r | {"text": texts[r["doc_id"]]} for r in rows], 8)
