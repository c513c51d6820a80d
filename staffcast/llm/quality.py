"""Quality classifier by compression: text is like the labelled texts whose dictionary compresses it better.

One zstandard dictionary is built from good labelled text and one from bad. The difference of the compressed sizes, as
a share of the text's own, tells the two apart. Text that repeats itself shrinks to little with either, so their mean
counts too. A logistic curve fitted on other labelled texts makes a probability of both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.labels import calibrated, calibration, labelled_sample
from staffcast.llm.text import held_out, read_documents, utf8

#: Documents to learn from, and good and bad ones each at least.
TRAINING_DOCS, LEAST_DOCS = 4000, 200
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
#: Bytes of a dictionary, and of the pieces in which texts are compressed: a long text would soon be its own dictionary.
DICTIONARY_BYTES, PIECE_BYTES = 16 << 10, 500


def pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or evenly chosen pieces of the texts where they are too few to train on."""
    samples = [piece for text in texts for piece in pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        step = sum(map(len, samples)) // DICTIONARY_BYTES + 1
        return b"\n".join(samples[::step])[:DICTIONARY_BYTES]


class QualityModel:
    """Two dictionaries and the calibration of what they tell."""

    def __init__(self, sample: list[tuple[bytes, int]]):
        # Every other text of each label makes the dictionaries, the rest the calibration.
        by_label = [[text for text, label in sample if label == k] for k in (0, 1)]
        self.dictionaries = [dictionary(texts[::2]) for texts in by_label]
        self.start()
        rest = [(text, k) for k in (0, 1) for text in by_label[k][1::2]]
        self.weights = calibration(self.sizes([text for text, _ in rest]), np.array([k for _, k in rest], float))

    def start(self) -> None:
        """Makes the compressors, which can't be sent to other processes."""
        self.compressors = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False) if d else zstandard.ZstdCompressor() for d in self.dictionaries]

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "weights": self.weights}

    def __setstate__(self, state):
        self.__dict__ |= state
        self.start()

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """For each whole text how much better the good dictionary compresses it, and its mean compressed size, in percent."""
        found = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            if text:
                bad, good = (sum(len(compressor.compress(piece)) for piece in pieces(text)) for compressor in self.compressors)
                found[i] = 100 * (bad - good) / len(text), 50 * (bad + good) / len(text)
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        return calibrated(self.sizes(texts), self.weights)


def quality_model(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS) -> QualityModel:
    """A model of about ``size`` labelled documents outside the held-out fold, and more where one label is rare.

    Its scores are probabilities at the sample's shares of good and bad. At the true ones a label of one in thousands
    would hardly ever be found, as a bounded sample can't give that much evidence against what is usual.
    """
    return QualityModel(labelled_sample(docs, labels, "quality", ~held_out(FOLDS, HELD_OUT), size, LEAST_DOCS))


def quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """One row per document: a struct ``doc`` of the columns in ``keep`` and its ``score`` from 0 to 1.

    Only the text is looked at. A null or empty one counts as shrinking to nothing. Repeated rows are repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    whole = docs.select(F.struct(*keep).alias("doc"), F.col("text").alias("scored"))

    def scan(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(shared.value.score(utf8(batch["scored"])))], names=["doc", "score"])

    return whole.mapInArrow(scan, whole.select("doc", F.lit(0.0).alias("score")).schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how likely it is of good quality."""
    docs = read_documents(spark, folder)
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality(docs, model, ["doc_id"]).select(
        "doc.doc_id", held_out(FOLDS, HELD_OUT, "doc.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
