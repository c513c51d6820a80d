"""Toxicity: a linear-chain conditional random field tags toxic words, and its marginals make a document's score.

Labels name documents, not words. A word is taken as toxic in a toxic document if it stands there after many different
words, and far more often than in clean ones; counting what stands before it keeps copied texts from vouching for their
own words. The field learns how sure each such word is, and how spans go on, from a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.labels import calibrated, calibration, sample_with_shares
from staffcast.llm.text import SpanHashes, blocks, hashed_words, held_out, read_documents, sums, utf8

#: Documents to learn from, and toxic and clean ones each at least: markers need many different contexts.
TRAINING_DOCS, LEAST_DOCS = 3000, 200
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
#: Different words before a marker in toxic documents at least, and how many times as often as in clean ones.
CONTEXTS, RATIO = 5, 12
#: Marginals below this are those of ordinary words and add nothing to a score.
FLOOR = 0.02
EPOCHS, RATE = 40, 0.5


class ToxicField:
    """The field: odds of each marker word being toxic, odds of going from one tag to the next, and the calibration."""

    def __init__(self, sample: list[tuple[bytes, int, float]]):
        texts, labels = [text for text, _, _ in sample], np.array([label for _, label, _ in sample], int)
        # Hashing takes many times a text's size in memory, so it goes by blocks.
        hashes, found = SpanHashes(), [(np.zeros(0, np.uint64), np.zeros(0, int))]
        found += [hashed_words(block, hashes)[::3] for block in blocks(texts)]
        words, counts = map(np.concatenate, zip(*found))
        toxic = np.repeat(labels, counts) == 1
        self.markers = self._find_markers(words, toxic)
        self.odds, self.step = np.full(len(self.markers) + 1, -3.0), np.zeros((2, 2))
        self._fit(self._known(words), toxic, counts)
        # One more text without toxic words counts as clean, so that without any labels nothing is toxic.
        self.weights = calibration(np.append(self._amount(texts), 0), np.append(labels, 0))
        # Where toxic documents were likelier to be chosen than clean ones, they are rarer than the sample says.
        shares = {label: share for _, label, share in sample}
        self.weights[0] -= np.log(shares.get(1, 1) / shares.get(0, 1)) if len(shares) > 1 else 0

    @staticmethod
    def _find_markers(words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        known, word = np.unique(words, return_inverse=True)
        pairs = word * len(known) + np.roll(word, 1)
        different = [np.unique(pairs[own]) // max(1, len(known)) for own in (toxic, ~toxic)]
        inside, outside = (np.bincount(own, minlength=len(known)) for own in different)
        rates = inside / max(1, len(different[0])), (outside + 0.5) / max(1, len(different[1]))
        return known[(inside >= CONTEXTS) & (rates[0] > RATIO * rates[1])]

    def _known(self, words: np.ndarray) -> np.ndarray:
        """The number of each word among the markers from 1 on; 0 for the others."""
        if not len(self.markers):
            return np.zeros(len(words), int)
        place = np.minimum(np.searchsorted(self.markers, words), len(self.markers) - 1)
        return np.where(self.markers[place] == words, place + 1, 0)

    def _fit(self, words: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> None:
        """Gradient ascent on the likelihood of the tags, with steps scaled by past gradients."""
        # Texts without a marker all look alike to the field: they would only add to what it knows of ordinary words.
        telling = np.repeat(sums(words > 0, counts) > 0, counts)
        words, toxic, counts = words[telling], toxic[telling], counts[sums(words > 0, counts) > 0]
        if not len(words):
            return
        tags = ((words > 0) & toxic).astype(int)
        first = np.zeros(len(words), bool)
        first[np.cumsum(counts) - counts] = True
        follows = ~first[1:]
        seen = np.array([[np.sum(follows & (tags[:-1] == i) & (tags[1:] == j)) for j in (0, 1)] for i in (0, 1)])
        past_odds, past_step = np.full(len(self.odds), 1e-6), np.full((2, 2), 1e-6)
        for _ in range(EPOCHS):
            marginals, steps = self._marginals(words, first, follows)
            slope = np.bincount(words, tags - marginals, len(self.odds)) - 0.01 * self.odds
            change = seen - steps - 0.01 * self.step
            past_odds += slope**2
            past_step += change**2
            self.odds += RATE * slope / np.sqrt(past_odds)
            self.step += RATE * change / np.sqrt(past_step)

    def _marginals(self, words: np.ndarray, first: np.ndarray, follows: np.ndarray | None = None):
        """How likely each word is toxic given its whole text and, if asked for, the expected steps between tags."""
        odds, step = np.exp(self.odds)[words], np.exp(self.step)
        last = np.roll(first, -1)
        before = _chain(odds, step, first)
        after = _chain(odds[::-1], step.T, last[::-1])[:, ::-1]
        clean, toxic = before[0] * after[0], before[1] * after[1] / odds
        marginals = toxic / (clean + toxic)
        if follows is None:
            return marginals
        pairs = before[:, None, :-1] * step[:, :, None] * after[None, :, 1:]
        return marginals, (pairs / pairs.sum((0, 1)))[:, :, follows].sum(2)

    def tags(self, texts: list[bytes], hashes: SpanHashes):
        """The marginal of every word that is more than ordinary, with its text and its place, and the texts' offsets."""
        words, starts, ends, counts = hashed_words(texts, hashes)
        known = self._known(words)
        # Without a marker in it, a text's marginals are all below the floor.
        telling = sums(known > 0, counts) > 0
        inside = np.repeat(telling, counts)
        text = np.repeat(np.arange(len(texts)), counts)[inside]
        if not len(text):
            return np.zeros(0), text, starts[:0], ends[:0]
        marginals = self._marginals(known[inside], np.diff(text, prepend=-1) > 0)
        high = marginals >= FLOOR
        return marginals[high], text[high], starts[inside][high], ends[inside][high]

    def _amount(self, texts: list[bytes]) -> np.ndarray:
        hashes, out = SpanHashes(), [np.zeros(0)]
        for block in blocks(texts):
            marginals, text, _, _ = self.tags(block, hashes)
            out.append(np.bincount(text, marginals, len(block)))
        return np.concatenate(out)

    def score(self, texts: list[bytes], hashes: SpanHashes) -> tuple[np.ndarray, list[list[int]]]:
        """The probability that each text is toxic, and the characters of its toxic words as start, end, start, end ..."""
        marginals, text, starts, ends = self.tags(texts, hashes)
        spans: list[list[int]] = [[] for _ in texts]
        sure = marginals >= 0.5
        if sure.any():
            characters = np.cumsum(np.frombuffer(b" " + b" ".join(texts), np.uint8) & 0xC0 != 0x80)
            begins = np.cumsum([0, *(len(t) + 1 for t in texts)])[text[sure]]
            for k, *span in zip(text[sure].tolist(), *((characters[at[sure]] - characters[begins]).tolist() for at in (starts, ends))):
                spans[k] += span
        return calibrated(np.bincount(text, marginals, len(texts)), self.weights), spans


def _chain(odds: np.ndarray, step: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word the weights of tags 0 and 1 after all words of its text up to it, as shares.

    Products of the words' 2 x 2 matrices are doubled in length until they span the longest text. A text's first matrix
    has equal rows, so what stands before it makes no difference.
    """
    m = np.empty((2, 2, len(odds)))
    m[:, 0], m[:, 1] = step[:, :1], step[:, 1:] * odds
    m[:, :, first] = np.stack([np.ones(first.sum()), odds[first]])[None]
    starts = np.flatnonzero(first)
    longest, reach = int(np.diff([*starts, len(odds)]).max()), 1
    while reach < longest:
        a, b = m[:, :, :-reach], m[:, :, reach:]
        product = a[:, :1] * b[None, 0] + a[:, 1:] * b[None, 1]
        m[:, :, reach:] = product / product.sum((0, 1))
        reach *= 2
    return m[0] / m[0].sum(0)


def toxic_field(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS) -> ToxicField:
    """A field learned from about ``size`` labelled documents outside the held-out fold, and more where toxic ones are rare."""
    return ToxicField(sample_with_shares(docs, labels, "toxic", ~held_out(FOLDS, HELD_OUT), size, LEAST_DOCS))


def toxicity(docs: DataFrame, field: ToxicField, keep: list[str]) -> DataFrame:
    """One row per document: a struct ``doc`` of the columns in ``keep``, its ``score`` from 0 to 1 and ``spans``.

    ``spans`` lists the characters of toxic words: start, end, start, end and so on. Only the text is looked at; a null
    or empty one gets the score of texts without any toxic word. Repeated rows are repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    whole = docs.select(F.struct(*keep).alias("doc"), F.col("text").alias("scored"))

    def scan(batches):
        hashes = SpanHashes()
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for block in blocks(utf8(batch["scored"])):
                found = shared.value.score(block, hashes)
                scores.append(found[0])
                spans += found[1]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(pa.int64()))], names=["doc", "score", "spans"])

    schema = whole.select("doc", F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("spans")).schema
    return whole.mapInArrow(scan, schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity is below the threshold, with all their columns."""
    return toxicity(docs, toxic_field(docs, labels), docs.columns).where(F.col("score") < THRESHOLD).select("doc.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how likely it is toxic, and which characters tell."""
    docs = read_documents(spark, folder)
    field = toxic_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity(docs, field, ["doc_id"]).select(
        "doc.doc_id", held_out(FOLDS, HELD_OUT, "doc.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans",
    )
