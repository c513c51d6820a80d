"""Texts in Arrow batches, cut into words with NumPy.

Words are found on UTF-8 bytes: every byte of a non-ASCII character is 0x80 or above, so a rule on ASCII
characters is the same rule on bytes. Texts are handled in blocks of bounded size, a longer text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_BYTES = 1 << 20
#: Bytes of lower-cased words: digits, letters and everything outside ASCII. The other bytes become spaces.
WORD_BYTE = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
SEPARATE = bytes(b if WORD_BYTE[b] else 32 for b in LOWER)


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The named columns of the documents table, ``doc_id`` and ``text`` unless told otherwise."""
    return spark.read.parquet(f"{folder}/documents.parquet").select(*(columns or ("doc_id", "text")))


def held_out(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fold that models don't learn from, by the CRC-32 of its id as text; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive groups of ``counts`` values; a group may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class SpanHashes:
    """64-bit hashes of spans of an array that depend on the values alone, not on where the span stands."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(values):
            base = 0x9E3779B97F4A7C15
            self.up, self.down = _powers(base, len(values)), _powers(pow(base, -1, 1 << 64), len(values))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.up[: len(values)], out=total[1:])
        hashes = (total[ends] - total[starts]) * self.down[starts]
        return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def hashed_words(texts: list[bytes], hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of several texts: their hashes, starts and ends in the texts joined by one byte, and the number in each text."""
    data = np.frombuffer(b" ".join(texts).translate(SEPARATE), np.uint8)
    starts, ends = runs(WORD_BYTE[data])
    last = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return hashes.of(data, starts, ends), starts, ends, np.diff(last, prepend=0)
