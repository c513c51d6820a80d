import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from staffcast.llm.manifest import FIELDS, audit


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    texts = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return h(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes):
    """The root of a list of digests, and each one's siblings from the bottom up with the number of those on its left."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in members[at]:
                    paths[i].append(([nodes[j] for j in run if j < at], [nodes[j] for j in run if j > at]))
        nodes, members = [h(*(nodes[j] for j in run)) for run in runs], [[i for j in run for i in members[j]] for run in runs]
    return nodes[0], paths


def expected(rows, received):
    sources = defaultdict(list)
    for row, text in zip(rows, received):
        sources[row["source"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), leaf(row | {"text": text}), row["doc_id"]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([one[2] for one in sorted(sources[s])]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    out = []
    for s, up in zip(order, above):
        for (_, _, own, now, doc_id), path in zip(sorted(sources[s]), trees[s][1]):
            node = now
            for left, right in path + up:
                node = h(*left, node, *right)
            out.append((doc_id, own, trees[s][0], root, h(*(x for left, right in path + up for x in left + right)), node, node == root))
    return out


def check(docs):
    rows = [r.asDict() for r in docs.collect()]
    found = [tuple(r) for r in audit(docs, "received").collect()]
    assert sorted(found, key=str) == sorted(expected(rows, [r["received"] for r in rows]), key=str)


def test_small_tables_with_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, received string, node string"
    rows = [(i, "one", "en", i, f"text {i}", f"text {i}" if i % 3 else "changed", "clash") for i in range(300)]
    rows += [(7, None, None, None, None, None, None), (None, "", "", 0, "", "", ""), (None, "é", None, 1, "ü\n", "ü", None), (5, "z", None, 1, "x" * 100_000, None, None)]
    rows += [(9, "twice", "de", 3, "same", "same", None)] * 5
    check(spark.createDataFrame(rows, schema))
    for n in (1, 2, 4):
        check(spark.createDataFrame(rows[:n], schema))
    assert audit(spark.createDataFrame([], schema), "received").count() == 0


def test_sample_documents(spark, folder):
    check(spark.read.parquet(f"{folder}/documents.parquet").withColumn("received", F.replace("text", F.lit("\n"), F.lit(""))))
