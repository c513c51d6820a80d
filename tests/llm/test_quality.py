import random
import zlib

import numpy as np

from staffcast.llm.quality import QualityModel, quality, quality_model, quality_scores


def sample(n, seed):
    """Made-up texts: every third is junk with symbols behind its words."""
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "epsilon"]) + rng.choice("abcdef") + ("***" if i % 3 == 0 else "") for _ in range(80)), int(i % 3 > 0)) for i in range(n)]


def test_unseen_texts_and_odd_ones(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in sample(600, 1)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in sample(600, 1)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_model(docs, labels)
    odd = [(1, None, ""), (2, "", ""), (None, "alphaa", ""), (None, "alphaa", ""), (3, "betaa gammab " * 50_000, "")]
    found = quality(spark.createDataFrame(odd, docs.schema), model, ["doc_id"]).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found) and found[0].score == found[1].score
    unseen = sample(300, 2)
    assert np.mean((model.score([t.encode() for _, t, _ in unseen]) >= 0.5) == [y for _, _, y in unseen]) > 0.95
    assert quality(docs.limit(0), model, ["doc_id"]).count() == 0
    assert len(QualityModel([]).score([b"abc", b""])) == 2 and len(QualityModel([(b"a", 1)]).score([b"abc"])) == 1


def test_held_out_documents_of_the_samples(spark, folder):
    rows = {r.doc_id: r for r in quality_scores(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    labels = [r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if rows[r.doc_id].held_out]
    assert np.mean([r.quality == rows[r.doc_id].predicted for r in labels]) > 0.93
