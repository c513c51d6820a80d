import random

from staffcast.llm.spelling import document_words, variant_forms, vocabulary


def near(a, b):
    """Whether one letter added, dropped or replaced turns a into b."""
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    return any(a[:i] + a[i + 1 :] == (b if len(a) > len(b) else b[:i] + b[i + 1 :]) for i in range(len(a)))


def forms(counts, ratio=2):
    """The expected rows by comparing all pairs of words."""
    rows, form = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * n else None
        rows[word] = [form[word], None, n, len(others), counts.get(form[word])]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word][1] = root
    return {word: tuple(row) for word, row in rows.items()}


def found(df):
    rows = [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_forms_are_those_of_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(500)}
    words |= {"z" * k for k in range(1, 40)} | {"colour", "color", "colours", "coluor", "x" * 30_000, "x" * 30_001, "x" * 15_000 + "y" + "x" * 15_000}
    counts = {w: 2 ** rng.randint(0, 12) for w in sorted(words)}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {}
    for long in (False, True):
        expected |= forms({w: n for w, n in counts.items() if (len(w) > 1000) == long})
    for range_words in (60, 100_000):
        assert found(variant_forms(vocabulary, range_words=range_words)) == expected
    assert variant_forms(vocabulary.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    texts = ["Straße straße ÉTÉ été x1y", None, "", "naïve-naïve_NAIVEĀb", "Straße", "Straße"]
    docs = spark.createDataFrame([(1, t, "clash") for t in texts], "doc_id long, text string, word string")
    words = document_words(docs)
    assert sorted(r.word for r in words.collect()) == sorted(["straße"] * 4 + ["ÉtÉ", "été", "x", "y", "naïve", "naïve", "naive", "b"])
    assert [tuple(r) for r in vocabulary(words).collect()] == [("straße", 4)]


def test_forms_of_the_sample_documents(spark, folder):
    counts = {r.word: r.n for r in vocabulary(document_words(spark.read.parquet(f"{folder}/documents.parquet")), min_count=15).collect()}
    assert 300 < len(counts) < 5000
    assert found(variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long"), range_words=200)) == forms(counts)
