import random
import zlib

import numpy as np

from staffcast.llm.language import LanguageModel, language_model, languages, predicted_languages

SYLLABLES = {"en": ["the", "ing", "tion", "wh", "ed"], "de": ["sch", "ung", "ein", "ich", "ed"], "fr": ["eau", "oi", "tion", "ê", "le"], "es": ["ción", "ado", "ñ", "que", "le"], "xx": ["kla", "qwo", "zzu"]}


def text(language, rng, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n))


def test_unseen_texts_and_odd_ones(spark):
    rng = random.Random(7)
    rows = [(i, text(language, rng), language, "clash") for i, language in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows + [(None, "x", "en", None), (900, None, "en", None), (901, "the", None, None)], "doc_id long, text string, lang string, score string")
    model = language_model(docs)
    assert set(model.pairs) == {("de", "en"), ("es", "fr")}
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "ß"), (5, text("es", rng, 50_000)), (None, text("de", rng)), (None, text("de", rng))]
    found = [(r.doc.doc_id, r.lang_pred) for r in languages(spark.createDataFrame(odd, "doc_id long, text string"), model, ["doc_id"]).collect()]
    assert found[:3] == [(1, "und"), (2, "und"), (3, "und")] and found[3][1] != "und" and found[4:] == [(5, "es"), (None, "de"), (None, "de")]
    unseen = [(language, text(language, rng)) for language in SYLLABLES for _ in range(20)]
    assert np.mean([model.predict(t.encode())[0] == language for language, t in unseen]) > 0.97
    assert LanguageModel([]).predict(b"abc") == ("und", 0.0) and LanguageModel([(b"abc", "en")]).predict(b"abd") == ("en", 1.0)


def test_a_rare_language_is_learned(spark):
    rng = random.Random(8)
    rows = [(i, text(language, rng), language) for i, language in enumerate((["en"] * 199 + ["xx"]) * 40)]
    model = language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), size=100)
    unseen = [(language, text(language, rng)) for language in ("en", "xx") for _ in range(50)]
    assert np.mean([model.predict(t.encode())[0] == language for language, t in unseen]) > 0.97


def test_held_out_documents_of_the_samples(spark, folder):
    rows = {r.doc_id: r for r in predicted_languages(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in rows.items())
    known = [r for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect() if rows[r.doc_id].held_out]
    assert np.mean([r.lang == rows[r.doc_id].lang_pred for r in known]) > 0.97
