import hashlib
import re

from staffcast.llm.decontamination import benchmark_contamination, find_passages, without_contaminated, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    """Words of the text, words in benchmark windows, and the items found, by comparing everything."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        n = min(window, len(other))
        wanted = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if other else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in wanted:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


ITEMS = [(1, "one two three four five six seven eight nine ten eleven"), (2, "été: Déjà!"), (10, "one two three four five six seven eight nine ten"), (3, ""), (4, None), (5, "solo")]
TEXTS = [
    "x ONE two,three four five six seven eight nine -- ten y", "one two three four five six seven eight nine", "", None, "été été déjà été", "a" * 70000 + " solo solo " + "b c " * 200000,
    "zero one two three four five six seven eight nine ten eleven one two three four five six seven eight nine ten eleven", "..!", "one two three four five", "six seven eight nine ten eleven", "x ONE two,three four five six seven eight nine -- ten y",
]


def test_hits_equal_a_comparison_of_all_windows(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for limit in (1 << 20, 40):  # a limit of 40 bytes looks the benchmark up in several parts
        rows = {r.doc.doc_id: r for r in find_passages(docs, benchmark, docs.columns, broadcast_bytes=limit).collect()}
        for i, text in enumerate(TEXTS):
            hits = sum(b - a for a, b in zip(rows[i].hits[::2], rows[i].hits[1::2]))
            assert (rows[i].n_words, hits, rows[i]["items"]) == brute(text, ITEMS), i
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 7, 8, 9]
    cut = {r.doc_id: r.text for r in without_passages(docs, benchmark).collect()}
    assert cut[0] == "x  y" and cut[4] == "été  été" and cut[3] is None and cut[1] == TEXTS[1]


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_passages(docs, none, ["doc_id"]).first()["items"] == []
    assert find_passages(docs.limit(0), none, ["doc_id"]).count() == 0


def test_report_over_the_sample_tables(spark, folder):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found = brute(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
    assert any(r.contaminated for r in rows)
