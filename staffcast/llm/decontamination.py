"""Benchmark decontamination: finding and removing test passages in training documents.

Every benchmark item gives its windows of consecutive normalised words. Their hashes are broadcast as sorted sets;
each task hashes every window of its documents at once, looks up the hashes, and compares the words of each hit.
A benchmark too large for one broadcast is looked up part by part, with the documents stored in between.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffcast.llm.text import LOWER, SEPARATE, WORD_BYTE, SpanHashes, blocks, read_documents, runs, utf8
from staffcast.session import stored

WINDOW_WORDS = 10
#: Benchmark text in one broadcast; its windows take about thirty times as much memory.
BROADCAST_BYTES = 4 << 20
_FILTER_BITS = 22


class WindowHashes:
    """Hashes of all windows of one length over a block of words."""

    def __init__(self):
        self.bytes, self.words = SpanHashes(), SpanHashes()

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.bytes.of(data, starts, ends)

    def of_windows(self, words: np.ndarray, length: int) -> np.ndarray:
        first = np.arange(max(0, len(words) - length + 1))
        return self.words.of(words, first, first + length)


class BenchmarkWindows:
    """The windows of benchmark items: their words with the items that hold them, and a sorted hash set per length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = text.translate(SEPARATE).split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                self.items[b" ".join(words[i : i + window])].add(item)
        lengths, hasher = defaultdict(list), WindowHashes()
        for passage in self.items:
            data = np.frombuffer(passage, np.uint8)
            words = hasher.of_words(data, *runs(WORD_BYTE[data]))
            lengths[len(words)].append(hasher.of_windows(words, len(words))[0])
        self.hashes = {n: np.sort(np.array(found, np.uint64)) for n, found in sorted(lengths.items())}
        self.maybe = {}
        for n, found in self.hashes.items():
            self.maybe[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.maybe[n][found >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hasher: WindowHashes, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, the first words of the windows whose hash is one of the benchmark's."""
        for n, known in self.hashes.items():
            hashes = hasher.of_windows(words, n)
            at = np.flatnonzero(self.maybe[n][hashes >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            yield n, at[known[place] == hashes[at]]


def _scan(texts: list[bytes], windows: BenchmarkWindows, hasher: WindowHashes) -> Iterator[tuple[int, list[int], set[str]]]:
    """For each text its number of words, its hit words as start, end, start, end ..., and the items found."""
    lowered = b" ".join(texts).translate(SEPARATE)
    data = np.frombuffer(lowered, np.uint8)
    starts, ends = runs(WORD_BYTE[data])
    lengths = np.array([len(t) + 1 for t in texts])
    text_ends = np.searchsorted(starts, np.cumsum(lengths))
    text_starts = np.concatenate([[0], text_ends[:-1]])
    text_of = np.repeat(np.arange(len(texts)), text_ends - text_starts)
    found = defaultdict(list)
    for n, at in windows.hits(hasher, hasher.of_words(data, starts, ends)):
        for i in at[text_of[at] == text_of[at + n - 1]].tolist():
            passage = b" ".join(lowered[starts[i] : ends[i + n - 1]].split())
            if passage in windows.items:
                found[text_of[i]].append((i, i + n, passage))
    for k in range(len(texts)):
        hit, items = np.zeros(text_ends[k] - text_starts[k] if k in found else 0, bool), set()
        for start, end, passage in found.get(k, ()):
            hit[start - text_starts[k] : end - text_starts[k]] = True
            items |= windows.items[passage]
        yield int(text_ends[k] - text_starts[k]), np.stack(runs(hit), 1).ravel().tolist(), items


def _benchmark_parts(benchmark: DataFrame, window: int, limit: int) -> Iterator[BenchmarkWindows]:
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // limit) or 1
    for part in range(parts):
        rows = items if parts == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        yield BenchmarkWindows([(r.item, bytes(r.text)) for r in rows.toLocalIterator()], window)


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW_WORDS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per document: a struct ``doc`` of the columns in ``keep``, and what of the benchmark it holds.

    ``n_words`` counts the words of the whole text, ``hits`` lists the runs of words inside benchmark windows (first
    word, word after the last, and so on), ``items`` the ids of the items found. A null or empty text has no words.
    Benchmark items without a text are left out; those without an id share the empty id. Repeated documents and
    items count each for themselves, and an item id once.
    """
    spark = docs.sparkSession
    marked = docs.select(F.struct(*keep).alias("doc"), F.col("text").alias("scanned"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for part, windows in enumerate(_benchmark_parts(benchmark, window, broadcast_bytes)):
        if part:
            marked = stored(marked, "decontamination")
        marked = marked.mapInArrow(_scanner(spark.sparkContext.broadcast(windows)), marked.schema)
    return marked.drop("scanned")


def _scanner(shared):
    def scan(batches):
        hasher = WindowHashes()
        for batch in batches:
            texts, n_words, hits, items = utf8(batch["scanned"]), [], [], []
            before = zip(batch["hits"].to_pylist(), batch["items"].to_pylist())
            for block in blocks(texts):
                for (n, new, found), (old, known) in zip(_scan(block, shared.value, hasher), before):
                    n_words.append(n)
                    hits.append(_union(old, new) if old else new)
                    items.append(sorted(found.union(known)))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["scanned"], pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))], names=batch.schema.names)

    return scan


def _union(a: list[int], b: list[int]) -> list[int]:
    """The union of two sorted lists of disjoint runs."""
    out: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    return find_passages(docs, benchmark, docs.columns, window).where(F.size("hits") == 0).select("doc.*")


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All documents, with the words of benchmark windows, and what stands between them, cut out of their texts."""
    marked = find_passages(docs, benchmark, docs.columns, window)

    def cut(batches):
        for batch in batches:
            texts = utf8(batch["text"])
            for k, hits in enumerate(batch["hits"].to_pylist()):
                if hits:
                    starts, ends = runs(WORD_BYTE[np.frombuffer(texts[k].translate(LOWER), np.uint8)])
                    edges = [0, *(int(e) for s, t in zip(hits[::2], hits[1::2]) for e in (starts[s], ends[t - 1])), len(texts[k])]
                    texts[k] = b"".join(texts[k][a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept = pa.array([t if known else None for t, known in zip(texts, batch["text"].is_valid().to_pylist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc"], kept], names=["doc", "text"])

    schema = T.StructType([marked.schema["doc"], T.StructField("text", T.StringType())])
    kept = marked.select("doc", "doc.text", "hits").mapInArrow(cut, schema)
    return kept.select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark windows, and of which items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    runs_of_hits = "transform(filter(hits, (h, i) -> i % 2 = 1), (end, i) -> end - hits[2 * i])"
    return find_passages(read_documents(spark, folder), benchmark, ["doc_id"]).select(
        "doc.doc_id",
        "n_words",
        F.expr(f"aggregate({runs_of_hits}, 0L, (n, run) -> n + run)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
