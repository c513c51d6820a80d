"""Scoring texts by prediction by partial matching, with counts of bytes after contexts of up to three bytes.

A byte is predicted from the longest context seen in training; if it never followed there, an escape leads to the next
shorter context, where the bytes of the longer one are excluded. The logarithms add up to the text's code length.

Counts cover all training documents and are never gathered whole. Documents are dealt into blocks of bounded size; each
block lists its distinct words and four-byte strings, and gets their counts over all blocks by one shuffle. Only what is
known of contexts is broadcast: there are at most 2 ** 24 of them. A word counts as itself or by a 63-bit hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.text import LOWER, SpanHashes, blocks, held_out, read_documents, runs, sums, utf8
from staffcast.session import stored

FOLDS, HELD_OUT = 7, 2
BLOCK_TEXT = 8 << 20
#: Stands before and after each text; UTF-8 has no such byte.
EDGE = b"\xff"
#: The key of the token at a text's end. Keys of words are negative, those of byte strings are not.
END = -1
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lower-cased words of all texts, the end of each included, and how many each text has."""
    keys, counts, hashes = [np.zeros(0, np.int64)], [], SpanHashes()
    for block in blocks(texts):
        data = np.frombuffer(b" ".join(block).translate(LOWER) + b" ", np.uint8)
        starts, ends = runs(~_SPACE[data])
        last = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in block]))
        own = (hashes.of(data, starts, ends) | np.uint64(1 << 63)).view(np.int64)
        keys.append(np.insert(own, last, END))
        counts.append(np.diff(last, prepend=0) + 1)
    return np.concatenate(keys), np.concatenate([np.zeros(0, int), *counts]).astype(int)


def strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of all texts, and the edge after each, with the three bytes before it as one number; how many each text has."""
    data = np.frombuffer(b"".join(3 * EDGE + text for text in texts) + 3 * EDGE, np.uint8).astype(np.uint32)
    keys = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    lengths = np.array([len(text) for text in texts], int)
    inside = np.ones(len(keys), bool)
    starts = np.cumsum(lengths + 3)
    inside[starts - 1] = inside[starts - 2] = False  # those that reach into the next text's edge
    return keys[inside], lengths + 1


def _block_counts(table: pa.Table) -> pa.Table:
    """A block's distinct words and byte strings, and how often its training documents have each."""
    texts, learn, found = utf8(table["text"].combine_chunks()), ~table["held_out"].to_numpy(), []
    for keys, counts in (words(texts), strings(texts)):
        codes, distinct = pd.factorize(keys)
        found.append(pa.table({"key": pa.array(distinct.astype(np.int64)), "n": pa.array(np.bincount(codes, np.repeat(learn, counts), len(distinct)).astype(np.int64))}))
    counted = pa.concat_tables(found)
    return counted.add_column(0, "block", pa.array(np.full(len(counted), table["block"][0].as_py())))


class Contexts:
    """What followed contexts of three bytes and fewer: for each how many bytes, how many different ones, and how often
    those followed the next shorter context."""

    def __init__(self, longest: pd.DataFrame, triples: pd.DataFrame):
        longest, triples = longest.sort_values("context"), triples.sort_values("key")
        key, n = triples["key"].to_numpy(np.int64), triples["n"].to_numpy(float)
        pairs = np.bincount(key & 0xFFFF, n, 1 << 16)
        single = pairs.reshape(256, 256).sum(0)
        self.counts = [(None, single), (None, pairs), (key, n)]
        contexts = key >> 8
        of_two, starts = np.unique(contexts, return_index=True)
        both = [np.add.reduceat(x, starts) if len(key) else n for x in (n, np.ones(len(n)), pairs[key & 0xFFFF])]
        table = pairs.reshape(256, 256)
        self.known = [
            (None, [np.array([single.sum()]), np.array([(single > 0).sum()]), np.zeros(1)]),
            (None, [table.sum(1), (table > 0).sum(1), (table > 0) @ single]),
            (of_two, both),
            (longest["context"].to_numpy(np.int64), [longest[c].to_numpy(float) for c in ("total", "different", "shorter")]),
        ]

    @staticmethod
    def _look_up(keys: np.ndarray | None, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if keys is None:
            return values[wanted]
        if not len(keys):
            return np.zeros(len(wanted))
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[place] == wanted, values[place], 0)

    def log10(self, strings_: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each string's last byte after the others; ``seen`` is the string's own count."""
        out, open_ = np.zeros(len(strings_)), np.ones(len(strings_), bool)
        excluded, apart = np.zeros(len(strings_)), np.zeros(len(strings_))
        for order in (3, 2, 1, 0):
            context = (strings_ >> 8) & ((1 << 8 * order) - 1)
            keys, known = self.known[order]
            total, different, shorter = (self._look_up(keys, values, context) for values in known)
            count = seen if order == 3 else self._look_up(*self.counts[order], strings_ & ((1 << 8 * (order + 1)) - 1))
            left, new = total - excluded, different - apart
            useful = open_ & (new > 0)
            found = useful & (count > 0)
            out[found] += np.log10(count[found] / (left + new)[found])
            escaped = useful & ~found
            out[escaped] += np.log10(new[escaped] / (left + new)[escaped])
            open_ &= ~found
            excluded, apart = shorter, different
        # A byte never seen at all: each of the others is as likely.
        out[open_] -= np.log10(256 - apart[open_])
        return out


def _context_tables(counted: DataFrame) -> Contexts:
    followed = counted.where("key >= 0 and first and n > 0").select("key", "n", F.expr("key & 16777215").alias("triple"))
    triples = stored(followed.groupBy("triple").agg(F.sum("n").alias("n")), "language_model")
    longest = followed.join(triples.withColumnRenamed("n", "shorter"), "triple").groupBy(F.shiftright("key", 8).alias("context"))
    longest = longest.agg(F.sum("n").alias("total"), F.count("*").alias("different"), F.sum("shorter").alias("shorter"))
    return Contexts(longest.toPandas(), triples.withColumnRenamed("triple", "key").toPandas())


def text_scores(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, token counts, ``base_score`` and ``score``, both in powers of ten.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; counts come from the documents that are not held out. ``base_score``
    adds up the words' smoothed frequencies, ``score`` is the byte model's. A null or empty text is only its end. Without
    training documents every byte is as likely as any other. Repeated rows are repeated, and count as often.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-size // BLOCK_TEXT) or 1))
    dealt = docs.select("doc_id", "text", "held_out", number.alias("block"))
    counts = dealt.select("block", "text", "held_out").groupBy("block").applyInArrow(_block_counts, "block long, key long, n long")
    same = Window.partitionBy("key")
    counted = stored(counts.select("block", "key", F.sum("n").over(same).alias("n"), (F.row_number().over(same.orderBy("block")) == 1).alias("first")), "language_model")
    tokens, distinct = counted.where("key < 0 and first and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast(_context_tables(counted))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        own = utf8(texts["text"].combine_chunks())
        key, n = known["key"].to_numpy(), known["n"].to_numpy()
        order = np.argsort(key)
        key, n = key[order], n[order]
        token, in_text = words(own)
        count = n[np.searchsorted(key, token)]
        base = sums(np.log10((count + 1) / (tokens + distinct + 1)), in_text)
        codes, found = pd.factorize(strings(own)[0])
        found = found.astype(np.int64)
        lengths = np.array([len(text) + 1 for text in own], int)
        logs = shared.value.log10(found, n[np.searchsorted(key, found)])
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(in_text, pa.int64()), "n_known": pa.array(sums(count > 0, in_text), pa.int64()),
            "train_tokens": pa.array(np.full(len(own), tokens), pa.int64()), "base_score": base, "score": sums(logs[codes], lengths),
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(counted.select("block", "key", "n").groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the probability of its text, by words and by bytes."""
    return text_scores(read_documents(spark, folder).withColumn("held_out", held_out(FOLDS, HELD_OUT)))
