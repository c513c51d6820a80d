import math
import re
import zlib
from collections import Counter, defaultdict

from staffcast.llm import language_model
from staffcast.llm.language_model import document_scores, text_scores


class Model:
    """The same prediction with a plain trie, byte by byte."""

    def __init__(self, texts):
        self.follow = defaultdict(Counter)
        for text in texts:
            data = b"\xff\xff\xff" + text + b"\xff"
            for i in range(3, len(data)):
                for order in range(4):
                    self.follow[data[i - order : i]][data[i]] += 1

    def probability(self, context, byte):
        p, excluded = 1.0, set()
        for order in (3, 2, 1, 0):
            left = {b: n for b, n in self.follow.get(context[3 - order :], {}).items() if b not in excluded}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if byte in left:
                return p * left[byte] / total
            p *= len(left) / total
            excluded |= set(left)
        return p / (256 - len(excluded))

    def log10(self, text):
        data = b"\xff\xff\xff" + text + b"\xff"
        return sum(math.log10(self.probability(data[i - 3 : i], data[i])) for i in range(3, len(data)))


def expected(rows):
    tokens = {i: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))] + [None] for i, (_, t, _) in enumerate(rows)}
    learn = [i for i, (_, _, held) in enumerate(rows) if not held]
    counts, model = Counter(w for i in learn for w in tokens[i]), Model([(rows[i][1] or "").encode() for i in learn])
    total, distinct = sum(counts.values()), len(counts)
    return [(doc, held, len(tokens[i]), sum(w in counts for w in tokens[i]), total, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i]), model.log10((t or "").encode())) for i, (doc, t, held) in enumerate(rows)]


def same(found, wanted):
    key = lambda r: (r[0] is None, r[0] or 0, r[2], r[5])
    assert len(found) == len(wanted)
    for a, b in zip(sorted(map(tuple, found), key=key), sorted(wanted, key=key)):
        assert a[:5] == b[:5] and math.isclose(a[5], b[5], rel_tol=1e-9, abs_tol=1e-9) and math.isclose(a[6], b[6], rel_tol=1e-9, abs_tol=1e-9), (a, b)
        assert a[6] <= 0


def test_scores_equal_a_plain_trie(spark, monkeypatch):
    texts = ["The cat sat.\n The CAT  sat on the mat", "", None, "the the the", "Zürich 漢字 😀", "a", "unseen \x00 letters: qxz", "the cat", "the cat", "mat " * 5000]
    rows = [(i if i != 8 else 7, t, i % 3 == 1) for i, t in enumerate(texts)] + [(None, "no id", False)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, held_out boolean, key string")
    for size in (8 << 20, 100):
        monkeypatch.setattr(language_model, "BLOCK_TEXT", size)
        same(text_scores(docs).collect(), expected(rows))
    unlearned = [(i, t, True) for i, t, _ in rows]
    same(text_scores(spark.createDataFrame(unlearned, "doc_id long, text string, held_out boolean")).collect(), expected(unlearned))
    assert text_scores(docs.limit(0)).count() == 0


def test_sample_documents(spark, folder):
    rows = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = document_scores(spark, folder).collect()
    assert len(found) == len(rows) and sum(r.train_tokens for r in found) == len(rows) * sum(len((t or "").split()) + 1 for _, t, held in rows if not held)
    held = [r for r in found if r.held_out]
    length = {i: len((t or "").encode()) for i, t, _ in rows}
    assert -sum(r.score for r in held) / math.log10(2) < 3 * sum(length[r.doc_id] for r in held)  # under three bits a byte
