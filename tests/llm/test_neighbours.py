import numpy as np

from staffcast.llm import neighbours
from staffcast.llm.neighbours import nearest, nearest_embeddings


def brute(vectors, queries, k=20):
    """Every query's nearest by comparing it with all."""
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], float)
    out = {}
    for query, v in queries:
        score, other = x @ np.array(v, float), ids != query
        order = np.lexsort((ids[other], -score[other]))[:k]
        out[query] = list(zip(ids[other][order].tolist(), score[other][order].tolist()))
    return out


def recall(rows, expected):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(expected) and all(len(found[q]) == len(expected[q]) for q in found)
    return np.mean([len({i for i, _ in expected[q]} & set(found[q])) / len(found[q]) for q in found])


def test_search_over_several_shards_finds_most(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_SIZE", 1500)
    vectors = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(4000, 32)).astype(np.float32))]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    rows = nearest(frame, frame.where("vec_id % 40 = 0")).collect()
    assert recall(rows, brute(vectors, vectors[::40])) >= 0.9


def test_tight_groups_in_a_full_shard_are_found(spark):
    rng = np.random.default_rng(4)
    sizes = [40] * 200 + [100] * 83 + [84]
    middles = np.repeat(rng.normal(size=(len(sizes), 64)), sizes, 0)
    x = (middles + 0.2 * rng.normal(size=middles.shape)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert len(x) == neighbours.SHARD_SIZE
    vectors = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(x)), x)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    rows = nearest(frame, frame.where("vec_id % 40 = 0")).collect()
    group = dict(zip((i for i, _ in vectors), np.repeat(sizes, sizes)))
    expected = brute(vectors, [v for v in vectors if v[0] % 40 == 0])
    for size in (40, 100):
        own = {q: found for q, found in expected.items() if group[q] == size}
        assert recall([r for r in rows if r.query_id in own], own) >= 0.95, size


def test_copies_ties_and_unusable_vectors(spark):
    copies = [(i, [1.0, 0.0]) for i in range(100, 0, -1)]
    usable = copies + [(200, [0.5, 0.5]), (201, [-1.0, 3.0])]
    odd = [(300, None), (301, [0.0, 0.0]), (302, [None, 1.0]), (303, [float("nan"), 1.0]), (304, [float("inf"), 1.0]), (None, [9.0, 9.0]), (305, [])]
    frame = spark.createDataFrame(usable + odd + copies[:7], "vec_id long, embedding array<float>")
    expected = brute(usable, [(100, [1.0, 0.0]), (3, [1.0, 0.0]), (200, [0.5, 0.5])])
    rows = nearest(frame, frame.where("vec_id in (3, 100, 200, 300, 301)")).collect()
    found = {q: [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in expected}
    assert found == expected and len(rows) == 60
    assert nearest(frame.limit(0), frame).count() == 0 and nearest(frame, frame.limit(0)).count() == 0
    assert nearest(frame.where("vec_id = 200"), frame.where("vec_id = 200")).count() == 0


def test_sample_embeddings(spark, folder):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = nearest_embeddings(spark, folder).collect()
    expected = brute(vectors, [v for v in vectors if v[0] % 20 == 0])
    assert recall(rows, expected) >= 0.9
    scores = dict(((q, i), s) for q, own in expected.items() for i, s in own)
    assert all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-12 for r in rows if (r.query_id, r.vec_id) in scores)
