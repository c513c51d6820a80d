import itertools
import os
import random
import zlib

import numpy as np

from staffcast.llm.text import SpanHashes
from staffcast.llm.toxicity import ToxicField, _chain, toxic_field, toxicity, toxicity_scores, without_toxic


def sample(n, seed=5):
    """Made-up documents: toxic ones hold several of three marker words, clean ones one at most."""
    rng = random.Random(seed)
    docs = []
    for i in range(n):
        words = rng.choices([f"w{k}" for k in range(300)], k=60)
        for _ in range(4 if i % 4 == 0 else rng.random() < 0.05):
            words.insert(rng.randrange(len(words)), rng.choice(["Grobian", "Flegel", "Rüpel"]))
        docs.append((i, " ".join(words), int(i % 4 == 0)))
    return docs


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    field = ToxicField([])
    field.odds, field.step = rng.normal(size=4), rng.normal(size=(2, 2))
    words, first = rng.integers(0, 4, 9), np.isin(np.arange(9), [0, 5, 6])
    expected = []
    for start, end in [(0, 5), (5, 6), (6, 9)]:
        total, toxic = 0.0, np.zeros(end - start)
        for tags in itertools.product((0, 1), repeat=end - start):
            weight = np.exp(sum(field.odds[w] for w, t in zip(words[start:end], tags) if t) + sum(field.step[a, b] for a, b in itertools.pairwise(tags)))
            total += weight
            toxic += weight * np.array(tags)
        expected += list(toxic / total)
    assert np.allclose(field._marginals(words, first), expected)
    assert np.allclose(_chain(np.ones(3), np.ones((2, 2)), np.array([True, False, False])).sum(0), 1)


def test_unseen_documents_and_their_toxic_words_are_found(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in sample(800)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y, None) for i, _, y in sample(800)] + [(None, 1, 1), (1, None, None)], "doc_id long, toxic int, quality int")
    field = toxic_field(docs, labels)
    odd = [(1, "ein Flegel, é ein Rüpel und ein Grobian! Flegel", "a"), (2, None, "b"), (3, "", "c"), (4, "ein Flegel " * 20000, "d"), (None, "w1 w2", "e"), (None, "w1 w2", "e")]
    found = {r.doc.doc_id: r for r in toxicity(spark.createDataFrame(odd, docs.schema), field, ["doc_id"]).collect()}
    assert [odd[0][1][a:b] for a, b in zip(found[1].spans[::2], found[1].spans[1::2])] == ["Flegel", "Rüpel", "Grobian", "Flegel"]
    assert found[1].score > 0.3 and found[4].score > 0.3 and max(found[i].score for i in (2, 3, None)) < 0.3
    unseen = spark.createDataFrame([(i, t, "clash") for i, t, _ in sample(200, seed=6)], docs.schema)
    right = [(r.score >= 0.3) == (r.doc.doc_id % 4 == 0) for r in toxicity(unseen, field, ["doc_id"]).collect()]
    assert np.mean(right) > 0.95
    clean = without_toxic(docs, labels)
    assert clean.columns == docs.columns and 560 < clean.count() < 640
    assert without_toxic(docs.limit(0), labels).count() == 0 and without_toxic(docs, labels.limit(0)).count() == 800


def test_rare_toxic_documents_are_learned_and_stay_rare(spark):
    made = sample(12_000)
    made = [(i, t, y) for i, t, y in made if not y or i % 240 == 0]  # 50 toxic ones among 9,050
    docs, labels = spark.createDataFrame([d[:2] for d in made], "doc_id long, text string"), spark.createDataFrame([d[::2] for d in made], "doc_id long, toxic int")
    field = toxic_field(docs, labels, size=500)
    unseen = sample(2000, seed=6)
    scores = field.score([t.encode() for _, t, _ in unseen], SpanHashes())[0]
    toxic = np.array([y for _, _, y in unseen]) == 1
    assert np.mean(scores[toxic] >= 0.3) > 0.9 and np.mean(scores[~toxic]) < 0.01


def test_held_out_documents_of_the_samples(spark, folder):
    rows = {r.doc_id: r for r in toxicity_scores(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in rows.items())
    labels = [r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if rows[r.doc_id].held_out]
    assert np.mean([r.toxic == rows[r.doc_id].predicted for r in labels]) > 0.9


def test_most_toxic_documents_of_a_larger_sample_are_found(spark, folder):
    larger = os.path.join(os.path.dirname(folder), "sf0.1")
    found = toxicity_scores(spark, larger).where("held_out").join(spark.read.parquet(f"{larger}/labels.parquet").where("toxic = 1"), "doc_id")
    assert np.mean([r.predicted for r in found.select("predicted").collect()]) > 0.9


def test_hashes_do_not_depend_on_the_place():
    values = np.frombuffer(b"abc abd abc", np.uint8)
    a, b, c = SpanHashes().of(values, np.array([0, 4, 8]), np.array([3, 7, 11]))
    assert a == c != b
