"""Learning from labelled documents: a bounded sample, and scores turned into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.session import stored

#: Different values of a label that are learned, the most frequent ones, and bytes of text in a sample.
LABEL_VALUES, SAMPLE_BYTES = 200, 64 << 20
_PARTS = 1 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, size: int, least: int = 0) -> list[tuple]:
    """Texts and labels of about ``size`` documents, or of all that are labelled where there are fewer.

    Of each value of the label there are about ``least`` at least, or all it has: rare values add as many as they lack.
    """
    return [row[:2] for row in sample_with_shares(docs, labels, label, learn, size, least)]


def sample_with_shares(docs: DataFrame, labels: DataFrame, label: str, learn: Column, size: int, least: int) -> list[tuple]:
    """The labelled sample, with each row's chance of being chosen, which is the same for all rows of one label value.

    They are chosen by a hash of their ids, so a document is in or out whatever the order of the rows. ``learn`` tells by
    ``doc_id`` which may be used. Documents without an id or label are left out, repeated ones count once: with the
    smallest label where they disagree, and with the smallest text. What goes to the driver is bounded: of more than
    ``LABEL_VALUES`` values the rarest are not learned, and of more than ``SAMPLE_BYTES`` of text the longest documents are not.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learn).select("doc_id", F.col(label).alias("label"))
    numbers = known.groupBy("label").agg(F.count("*").alias("number")).orderBy(F.desc("number"), "label").limit(LABEL_VALUES)
    share = F.least(F.lit(1.0), F.greatest(F.lit(size / max(1, known.count())), F.lit(float(least)) / F.col("number")))
    known = known.join(F.broadcast(numbers), "label").select("doc_id", "label", share.alias("share"))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(_PARTS)) < F.col("share") * _PARTS)
    chosen = chosen.groupBy("doc_id").agg(F.min(F.struct("label", "share")).alias("known"))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = stored(rows.select("doc_id", "text", "known.*", F.octet_length("text").alias("length")), "labels")
    lengths = np.sort(rows.select("length").toArrow()["length"].to_numpy())
    over = lengths[np.cumsum(lengths, dtype=np.int64) > SAMPLE_BYTES]
    if len(over):
        rows = rows.where(F.col("length") < int(over[0]))
    found = rows.orderBy("doc_id", "text").toPandas().drop_duplicates("doc_id")
    return [(bytes(text), known, share) for text, known, share in zip(found["text"], found["label"].tolist(), found["share"])]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The intercept and slopes by which columns of values give the probability of label 1.

    Fitted by Newton's method with a weak pull to zero, which keeps it defined for one class or none.
    """
    x = np.column_stack([np.ones(len(values)), values])
    weights, pull = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
    for _ in range(30):
        p = logistic(x @ weights)
        weights += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(pull), x.T @ (labels - p) - pull * weights)
    return weights


def calibrated(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return logistic(weights[0] + np.column_stack([values]) @ weights[1:])
