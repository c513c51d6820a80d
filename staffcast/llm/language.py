"""Language identification in two steps: the family first, then the language among its relatives.

Linear support vector machines on hashed byte n-grams tell the families apart, one against the rest. Within a family
every pair of languages has its own machine, fitted on these two alone, and the language that wins most pairs is taken.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.labels import labelled_sample, logistic
from staffcast.llm.text import LOWER, held_out, read_documents, utf8

#: Documents to learn from, and those of each language at least, so that rare ones are known too.
TRAINING_DOCS, LEAST_DOCS = 1500, 50
FOLDS, HELD_OUT = 4, 2
UNDETERMINED = "und"
#: Languages by family; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv yi".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk tr uz".split(),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
#: Hash values of n-grams, and the lengths counted.
FEATURES, LENGTHS = 1 << 12, (1, 2, 3, 4)
_LETTER = re.compile(rb"[A-Za-z]")
STEPS, PENALTY = 80, 1e-3


def has_letter(text: bytes) -> bool:
    return bool(_LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode())))


def features(text: bytes) -> np.ndarray:
    """Square roots of the counts of hashed n-grams over the whole lower-cased text, scaled to length one."""
    data = np.frombuffer(b" " + text.translate(LOWER) + b" ", np.uint8).astype(np.uint32)
    counts, hashes = np.zeros(FEATURES), np.zeros(len(data), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if n > len(data):
            break
        hashes = hashes[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
        if n in LENGTHS:
            counts += np.bincount((hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def support_vector_machine(x: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss for sides +1 and -1 of equal weight, by accelerated descent."""
    side = side.astype(np.float32)
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(STEPS):
        short = np.maximum(0, 1 - side * (x @ ahead))
        moved = ahead + (share * side * short) @ x - np.float32(0.5 * PENALTY) * ahead
        weights, ahead = moved, moved + np.float32(step / (step + 3)) * (moved - weights)
    return weights


class LanguageModel:
    """Machines for the families, and for each pair of languages in one family."""

    def __init__(self, sample: list[tuple[bytes, str]]):
        sample = [(text, language) for text, language in sample if has_letter(text)]
        x = np.array([features(text) for text, _ in sample], np.float32).reshape(len(sample), FEATURES)
        languages = np.array([language for _, language in sample], object)
        families = np.array([FAMILY_OF.get(language, language) for language in languages], object)
        self.languages = {family: sorted(set(languages[families == family])) for family in sorted(set(families))}
        self.families = np.array([support_vector_machine(x, np.where(families == family, 1, -1)) for family in self.languages]).reshape(-1, FEATURES)
        self.pairs = {}
        for relatives in self.languages.values():
            for a, b in itertools.combinations(relatives, 2):
                own = (languages == a) | (languages == b)
                self.pairs[a, b] = support_vector_machine(x[own], np.where(languages[own] == a, 1, -1))

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language of a text and how sure that is; undetermined with 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        x = features(text)
        margins = self.families @ x
        order = np.argsort(-margins, kind="stable")
        relatives = list(self.languages.values())[order[0]]
        sure = logistic(4 * (margins[order[0]] - margins[order[1]])) if len(order) > 1 else 1.0
        wins = {language: 0.0 for language in relatives}
        for a, b in itertools.combinations(relatives, 2):
            margin = self.pairs[a, b] @ x
            # A pair is won outright; the margin only breaks ties.
            wins[a] += (margin >= 0) + 1e-3 * np.tanh(margin)
            wins[b] += (margin < 0) - 1e-3 * np.tanh(margin)
        best = max(relatives, key=wins.get)
        for a, b in itertools.combinations(relatives, 2):
            if best in (a, b):
                sure *= logistic(4 * (self.pairs[a, b] @ x) * (1 if best == a else -1))
        return best, float(sure)


def language_model(docs: DataFrame, size: int = TRAINING_DOCS) -> LanguageModel:
    """A model of about ``size`` documents with a language outside the held-out fold, and more where languages are rare."""
    return LanguageModel(labelled_sample(docs, docs, "lang", ~held_out(FOLDS, HELD_OUT), size, LEAST_DOCS))


def languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """One row per document: a struct ``doc`` of the columns in ``keep``, ``lang_pred`` and ``score`` from 0 to 1.

    Only the text is looked at. Without letters, and so for null, the language is ``und``. Repeated rows are repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    whole = docs.select(F.struct(*keep).alias("doc"), F.col("text").alias("read"))

    def scan(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in utf8(batch["read"])]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["doc", "lang_pred", "score"])

    return whole.mapInArrow(scan, whole.select("doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the language that its text is in, and how sure that is."""
    model = language_model(read_documents(spark, folder, "doc_id", "text", "lang"))
    return languages(read_documents(spark, folder), model, ["doc_id"]).select("doc.doc_id", held_out(FOLDS, HELD_OUT, "doc.doc_id").alias("held_out"), "lang_pred", "score")
