import os
import random

import corpus_pipeline


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices([f"word{k}" for k in range(500)], k=n))


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    # All texts and the credential are made up for the test.
    passage = prose(1000, 14)
    insults = " Grobian x Flegel y Grobian z Flegel "
    rows = [(i, prose(i) + (insults + prose(-i) + insults if i < 20 else ""), "en", "s", 1) for i in range(100)]
    rows += [(200, rows[50][1], "en", "s", 1), (201, rows[50][1] + " ", None, None, None), (202, prose(202) + " " + passage, "en", "s", 1), (203, prose(203) + " token = abcdefghijklmnop", "en", "s", 1)]
    rows += [(204, None, None, None, None), (None, prose(205), "en", "s", 1), (60, rows[60][1], "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    spark.createDataFrame([(i, int(i < 20)) for i in range(100)], "doc_id long, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {*range(20, 100), 203, 204, None} and found.count() == len(rows)
    assert rows[203].text == prose(203) + " [REDACTED]" and rows[203].n_chars == len(rows[203].text)
    assert rows[204].n_tokens == 0 and rows[21].n_tokens == len(rows[21].token_ids) / 4 > 0


def test_stages_on_tables_with_nulls_and_repeats(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert 0.5 * docs.count() < found.count() < docs.count()
