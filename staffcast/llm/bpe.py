"""Byte-level BPE: encoding documents to token ids, and ids back to text.

The vocabulary file is read where the job is started and broadcast. Ordinary texts are encoded whole. A stretch that the
splitter leaves in one piece, such as text without spaces, can be very long: it is cut into leaves that are encoded
together, in parallel, and joined pairwise as a tree. At each join a window of tokens is encoded anew and widened until
its first and last tokens are those that the two sides had there. As BPE is decided between neighbouring tokens, the
joined tokens are then those of the whole.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.text import read_documents, utf8

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies split text, and the same with the white space they mean spelled out for this language.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(SPLIT.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
#: Characters without a split beyond which a stretch is encoded as a tree, and in each leaf.
LONG, LEAF = 2000, 1000
UNSPLIT = regex.compile(f"[^{SPACE}]{{{LONG}}}|[{SPACE}]{{{LONG}}}")
#: Tokens on each side of a join that are encoded anew at first.
WINDOW = 4


def vocabulary_file(path: str | None = None) -> str:
    """The vocabulary's JSON text; by default that of the folder named in the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: visible Latin-1 characters stand for
    themselves, the other bytes take the characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_texts(vocabulary: str) -> dict[int, bytes]:
    """The bytes that each token stands for, special tokens included."""
    parts, bytes_of = json.loads(vocabulary), _byte_characters()
    tokens = {i: bytes(bytes_of.get(c, 0) for c in token) for token, i in parts["model"]["vocab"].items()}
    return tokens | {token["id"]: token["content"].encode() for token in parts["added_tokens"]}


def decode(tokens: dict[int, bytes], ids: bytes) -> str:
    """The text of little-endian 32-bit token ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I").tolist())).decode("utf-8", "replace")


class Encoder:
    """Encodes with one vocabulary, whose ids follow the order of its merges."""

    def __init__(self, vocabulary: str):
        self.tokens = token_texts(vocabulary)
        self.special = {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]}
        self.names = set(self.special)
        ranks = {text: i for i, text in self.tokens.items() if i not in self.special.values()}
        self.bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> list[int]:
        """The token ids of a text; the strings of special tokens in it stand for these tokens."""
        if not UNSPLIT.search(text):
            return self.bpe.encode(text, allowed_special=self.names)
        ids: list[int] = []
        special = "|".join(map(regex.escape, self.names)) or "(?!)"
        for part in regex.split(f"({special})", text):
            pieces = [part] if part in self.special else PIECE.findall(part)
            for piece in pieces:
                ids += self.encode_unsplit(piece) if len(piece) > LONG else self.bpe.encode(piece, allowed_special=self.names)
        return ids

    def encode_unsplit(self, piece: str, leaf: int = LEAF) -> list[int]:
        """The ids of one unsplit piece, from the ids of its leaves."""
        runs = self.bpe.encode_ordinary_batch([piece[i : i + leaf] for i in range(0, len(piece), leaf)])
        while len(runs) > 1:
            runs = [self._join(*runs[i : i + 2]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
        return runs[0] if runs else []

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = WINDOW
        while True:
            first, last = max(0, len(left) - width), min(len(right), width)
            width *= 2
            try:
                window = b"".join(self.tokens[i] for i in left[first:] + right[:last]).decode()
            except UnicodeDecodeError:  # the window's edge lies inside a character
                continue
            ids = self.bpe.encode_ordinary(window)
            if (not first or ids[0] == left[first]) and (last == len(right) or ids[-1] == right[last - 1]):
                return left[:first] + ids + right[last:]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One per Python worker."""
    return Encoder(vocabulary)


@lru_cache(maxsize=1)
def _decoder(vocabulary: str) -> dict[int, bytes]:
    return token_texts(vocabulary)


def encoded(docs: DataFrame, vocabulary: str | None = None, drop_text: bool = False) -> DataFrame:
    """The documents with ``token_ids``, their whole texts' ids as little-endian 32-bit integers in a binary.

    ``vocabulary`` is the path of a tokenizers JSON file. A null or empty text has no ids. A column that is already
    called ``token_ids`` is replaced. ``drop_text`` leaves the text out of the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary))
    kept = [c for c in docs.columns if c != "token_ids" and not (drop_text and c == "text")]
    whole = docs.select(F.struct(*kept).alias("doc"), F.col("text").alias("source_text"))

    def scan(batches):
        encoder = _encoder(shared.value)
        for batch in batches:
            ids = [array("I", encoder.encode(text.decode())).tobytes() for text in utf8(batch["source_text"])]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(ids, pa.binary())], names=["doc", "token_ids"])

    schema = whole.select("doc", F.lit(b"").alias("token_ids")).schema
    return whole.mapInArrow(scan, schema).select("doc.*", "token_ids")


def decoded(ids: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``ids`` with ``decoded_text``, the text that their ``token_ids`` stand for; null ids stand for none."""
    shared = ids.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary))

    def scan(batches):
        tokens = _decoder(shared.value)
        for batch in batches:
            texts = [decode(tokens, ids or b"") for ids in batch["token_ids"].to_pylist()]
            yield batch.append_column("decoded_text", pa.array(texts, pa.string()))

    return ids.mapInArrow(scan, ids.withColumn("decoded_text", F.lit("")).schema)


def token_count(ids: str = "token_ids") -> Column:
    """How many ids a binary of them holds."""
    return (F.octet_length(ids) / 4).cast("long")


def with_token_ids(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents with the ids of their texts and how many there are."""
    return encoded(docs, vocabulary).withColumn("n_tokens", token_count())


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number and digest of its token ids, and the digest of the text they decode to."""
    return decoded(encoded(read_documents(spark, folder), drop_text=True)).select(
        "doc_id", token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )
