"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint's bits are the majority over the hashes of a document's word shingles. Distinct fingerprints are sorted
by Gray rank, where neighbours share most bits, and dealt into ranges. Over each range stands a tree whose nodes hold
the bits that all fingerprints below share and their parents do not; a search adds up differences on the way down and
drops whole groups beyond the limit. The same tree over the ranges' own shared bits tells which ranges a fingerprint
must visit, so every pair within the limit meets in one task. Each task passes on few links per fingerprint, enough to
keep its components whole, and the components of these links are found by contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.components import smallest_reachable
from staffcast.llm.text import LOWER, blocks, read_documents, sums, utf8
from staffcast.session import stored

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
#: Fingerprints in one range of the index, and children of a tree node.
RANGE_SIZE, FAN = 50_000, 8
#: Fingerprints that search together; more take more memory.
SEARCHES = 4096
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of every run of ``words`` lower-cased words; a shorter text is one shingle, an empty one has none."""
    text = b" ".join(text.translate(LOWER).split())
    if not text:
        return []
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()
    digest = xxhash.xxh64_intdigest
    starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(text)][words - 1 :] or [len(text)]
    return [digest(text[a:b], SEED) for a, b in zip(starts, ends)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of ``counts`` consecutive hashes, the bits set in over half of them; zero for none."""
    # Eight bits at a time are added up in the eight bytes of a word, over at most 255 hashes, then by group.
    sizes = np.array([min(255, n - i) for n in counts.tolist() for i in range(0, n, 255)], int)
    parts = -(-counts // 255)
    out = np.zeros(len(counts), np.uint64)
    if len(sizes):
        starts = np.cumsum(sizes) - sizes
        for shift in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts).view(np.uint8).reshape(-1, 8)
            for byte in range(8):
                out |= (2 * sums(lanes[:, byte].astype(np.int64), parts) > counts).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns in ``keep`` and ``bits``, the 64 bits of each document's fingerprint as a signed long."""
    kept = docs.select(*(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)), F.col("text").alias("hashed"))

    def scan(batches):
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for block in blocks(utf8(batch["hashed"])):
                hashes = [shingle_hashes(t, shingle_words) for t in block]
                found.append(majority_bits(np.array([h for own in hashes for h in own], np.uint64), np.array([len(own) for own in hashes])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(found).view(np.int64))], names=[*batch.schema.names[:-1], "bits"])

    schema = kept.drop("hashed").withColumn("bits", F.lit(0).cast("long")).schema
    return kept.mapInArrow(scan, schema).toDF(*keep, "bits")


class GrayTree:
    """Groups of fingerprints in Gray order under nodes that hold the bits shared by everything below them.

    A leaf is a fingerprint, or a group given by the bits all its members have and the bits any of them has.
    """

    def __init__(self, every: np.ndarray, some: np.ndarray):
        levels = [(every, ~(every ^ some))]
        while len(every) > FAN:
            cuts = np.arange(0, len(every), FAN)
            every, some = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)
            levels.append((every, ~(every ^ some)))
        above = [np.repeat(shared, FAN)[: len(levels[i][0])] for i, (_, shared) in enumerate(levels[1:])]
        self.levels = [(bits, shared & ~up) for (bits, shared), up in zip(levels, [*above, np.zeros_like(every)])][::-1]

    def search(self, queries: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions, of a query and of a leaf that can differ from it in ``most`` bits or fewer."""
        for first in range(0, len(queries), SEARCHES):
            own = queries[first : first + SEARCHES]
            query, node, apart = np.arange(len(own)), np.zeros(len(own), np.int64), np.zeros(len(own), np.uint8)
            for bits, mask in self.levels:
                query, apart = np.repeat(query, FAN), np.repeat(apart, FAN)
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                there = node < len(bits)
                query, node, apart = query[there], node[there], apart[there]
                apart = apart + np.bitwise_count((own[query] ^ bits[node]) & mask[node])
                near = apart <= most
                query, node, apart = query[near], node[near], apart[near]
            yield query + first, node


def gray_rank(bits: str):
    """The position of a fingerprint in the Gray code, by which neighbours differ in one bit."""
    rank = bits
    for shift in (1, 2, 4, 8, 16, 32):
        rank = f"({rank} ^ shiftrightunsigned({rank}, {shift}))"
    return F.expr(rank)


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Components, as the smallest member of each, after linking a and b."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _tree_links(component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each component's members as a tree with sixteen children a node, small values on top."""
    order = np.argsort(component, kind="stable")
    starts = np.flatnonzero(np.diff(component[order], prepend=-1))
    sizes = np.diff([*starts, len(order)])
    place = np.arange(len(order)) - np.repeat(starts, sizes)
    above = np.repeat(starts, sizes) + (place - 1) // 16
    return order[place > 0], order[above[place > 0]]


def links(prints: DataFrame, most: int = MAX_BITS, range_size: int = RANGE_SIZE) -> DataFrame:
    """Links a, b that join all of the distinct fingerprints ``bits`` that differ in ``most`` bits or fewer.

    Any two such fingerprints are connected, through others within the limit or directly. A fingerprint has at most 17
    links from each range it visits, however many lie near it.
    """
    ranges = -(-prints.count() // range_size) or 1
    dealt = prints.select("bits").repartitionByRange(ranges, gray_rank("bits")).select("bits", F.spark_partition_id().alias("range"))
    dealt = stored(dealt, "simhash")
    tops = dealt.groupBy("range").agg(F.bit_and("bits").alias("every"), F.bit_or("bits").alias("some")).toPandas().sort_values("range")
    top_tree = GrayTree(*(tops[c].to_numpy(np.int64).view(np.uint64) for c in ("every", "some")))
    numbers = tops["range"].to_numpy(np.int64)

    def visit(batches):
        for batch in batches:
            bits, own = (batch[c].to_numpy() for c in ("bits", "range"))
            for query, top in top_tree.search(bits.view(np.uint64), most):
                later = numbers[top] >= own[query]
                query, to = query[later], numbers[top[later]]
                yield pa.RecordBatch.from_pydict({"bits": bits[query], "range": to, "own": own[query] == to})

    def link(table: pa.Table) -> pa.Table:
        bits, own = np.unique(table["bits"].to_numpy()).view(np.uint64), np.sort(table.filter(table["own"])["bits"].to_numpy())
        leaves = own.view(np.uint64)
        ranks = leaves.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            ranks ^= ranks >> np.uint64(shift)
        leaves = leaves[np.argsort(ranks)]
        place = np.searchsorted(bits.view(np.int64), leaves.view(np.int64))
        component = np.arange(len(bits))
        for query, leaf in GrayTree(leaves, leaves).search(bits, most):
            component = _join(component, query, place[leaf])
        a, b = _tree_links(component)
        return pa.table({"a": bits.view(np.int64)[a], "b": bits.view(np.int64)[b]})

    visits = dealt.mapInArrow(visit, "bits long, range long, own boolean")
    return visits.groupBy("range").applyInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` in hexadecimal and ``component_id``.

    Documents are linked if their fingerprints differ in ``most`` bits or fewer; ``component_id`` is the smallest key that
    links reach, the document's own included. Texts without words have the fingerprint zero. Rows with a null key belong
    to their component but cannot name it: a component without any other has a null id. Repeated rows are repeated.
    """
    prints = stored(fingerprints(docs.select(F.col(key).alias("key"), "text"), ["key"], shingle_words), "simhash")
    nodes = stored(prints.groupBy("bits").agg(F.min("key").alias("low")), "simhash")
    linked = stored(links(nodes, most), "simhash")
    lows = smallest_reachable(nodes.select(F.col("bits").alias("node"), "low"), linked)
    return prints.join(lows.withColumnRenamed("node", "bits"), "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("low").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, with all its columns.

    A document without an id goes by a negative number made from its text. Rows with the same id but different texts are
    different documents, which replace each other only within a group; of repeated rows one stays.
    """
    number = F.xxhash64("text")
    key = F.struct(F.coalesce("doc_id", number.bitwiseOR(F.lit(-(1 << 63)))).alias("id"), number.alias("text"))
    kept = near_duplicates(docs.select(key.alias("key"), "text"), "key", shingle_words, most).where("key = component_id").select("key")
    whole = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    return whole.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicates(read_documents(spark, folder))
