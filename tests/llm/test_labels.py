import numpy as np
from pyspark.sql import functions as F

from staffcast.llm import labels
from staffcast.llm.labels import labelled_sample, sample_with_shares
from staffcast.llm.quality import FOLDS, HELD_OUT, THRESHOLD, quality_model
from staffcast.llm.text import held_out


def test_a_column_of_many_values_stays_bounded(spark):
    """Made-up labels: two common languages and 100,000 values that occur once each."""
    docs = spark.range(104_000).selectExpr("id as doc_id", "concat('text ', id) as text", "case when id < 2000 then 'aa' when id < 4000 then 'bb' else cast(id as string) end as lang")
    found = labelled_sample(docs, docs, "lang", F.lit(True), 1000, 50)
    assert len({label for _, label in found}) <= labels.LABEL_VALUES and len(found) < 1000 + 50 * labels.LABEL_VALUES
    assert min(sum(label == k for _, label in found) for k in ("aa", "bb")) > 20


def test_the_longest_texts_are_left_out_beyond_the_bound(spark, monkeypatch):
    monkeypatch.setattr(labels, "SAMPLE_BYTES", 1000)
    docs = spark.createDataFrame([(i, "x" * n) for i, n in enumerate([10, 300, 5000, 300, 0, 390, 400])] + [(7, None)], "doc_id long, text string")
    known = docs.select("doc_id", F.lit(1).alias("quality"))
    assert sorted(len(text) for text, _ in labelled_sample(docs, known, "quality", F.lit(True), 100)) == [0, 0, 10, 300, 300, 390]


def test_repeated_rows_that_disagree_count_once_by_rule(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (2, "c"), (None, "d")], "doc_id long, text string")
    known = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (2, None), (None, 1), (3, 1)], "doc_id long, quality int")
    assert sample_with_shares(docs, known, "quality", F.lit(True), 100, 0) == [(b"a", 0, 1.0), (b"c", 1, 1.0)]
    assert sample_with_shares(docs.limit(0), known.limit(0), "quality", F.lit(True), 100, 0) == []


def test_rare_bad_texts_are_learned(spark):
    """Made-up texts: one in a thousand is full of symbols."""
    good, bad = "concat_ws(' ', transform(sequence(1, 40), i -> concat('word', pmod(xxhash64(id, i), 50))))", "repeat(concat('$$$ ', pmod(id, 7), ' !!! '), 30)"
    docs = spark.range(60_000).selectExpr("id as doc_id", f"if(id % 1000 = 0, {bad}, {good}) as text", "int(id % 1000 > 0) as quality")
    model = quality_model(docs, docs, 1000)
    unseen = docs.where(held_out(FOLDS, HELD_OUT)).where("quality = 0 or doc_id % 50 = 1")
    found = [(r.quality, model.score([r.text.encode()])[0] >= THRESHOLD) for r in unseen.collect()]
    for label in (0, 1):
        assert np.mean([good == label for known, good in found if known == label]) > 0.95
