import random
from collections import Counter

import numpy as np
import xxhash

from staffcast.llm.components import contracted, smallest_reachable
from staffcast.llm.simhash import document_groups, fingerprints, links, near_duplicates, without_near_duplicates


def fingerprint(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: 32 for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, most=2):
    """The component of each fingerprint by comparing all pairs."""
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= most:
                parent[root(a)] = root(b)
    return {p: root(p) for p in parent}


def test_fingerprints_take_the_majority_of_all_shingles(spark):
    rng = random.Random(1)
    texts = ["", None, " \t\n", "one", "One  TWO", "a b c", "Ünï\x0bcode ÄB words\xa0here", " ".join(rng.choices("abcdefgh", k=3000)), "x y " * 40000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.bits % (1 << 64) for r in fingerprints(docs, ["doc_id"]).collect()}
    assert found == {i: fingerprint(t) for i, t in enumerate(texts)}


def test_links_connect_what_a_comparison_of_all_pairs_connects(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for centre in list(prints)[:20]:
        for _ in range(25):
            centre ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(centre)
    dense = rng.getrandbits(64)
    prints |= {dense ^ (1 << i) for i in range(64)}  # all within two bits of each other
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(sorted(prints))]
    nodes = spark.createDataFrame(rows, "bits long, low long")
    expected = groups(prints)
    lows = {}
    for (bits, low), p in zip(rows, sorted(prints)):
        lows[expected[p]] = min(low, lows.get(expected[p], low))
    for range_size in (40, 100_000):
        found = links(nodes, 2, range_size).cache()
        assert max(Counter(x for r in found.collect() for x in (r.a, r.b)).values()) < 17 * 30
        got = {r.node: r.low for r in smallest_reachable(nodes.withColumnRenamed("bits", "node"), found).collect()}
        assert got == {bits: lows[expected[p]] for (bits, _), p in zip(rows, sorted(prints))}


def test_a_long_chain_is_one_component(spark):
    nodes = spark.createDataFrame([(i, 1000 - i) for i in range(300)], "node long, low long")
    chain = spark.createDataFrame([(i, i + 1) for i in range(299) if i != 100], "a long, b long")
    found = {r.node: r.low for r in smallest_reachable(nodes, chain).collect()}
    assert found == {i: 900 if i <= 100 else 701 for i in range(300)}


def test_only_linked_nodes_enter_the_next_round(spark):
    nodes = spark.createDataFrame([(i, i) for i in range(300)], "node long, low long")
    pairs = [(i, i + 1) for i in range(0, 100, 2)] + [(i, i + 1) for i in range(200, 299)]
    moves, joined, left = contracted(nodes.where("node < 100 or node >= 200"), spark.createDataFrame(pairs, "a long, b long"), 1)
    ends = {x for r in left.collect() for x in r}
    assert {r.node for r in joined.where("linked").collect()} == ends and all(200 <= end < 300 for end in ends)
    assert moves.count() == 200 and joined.where("not linked and node < 100").count() == 50


def test_one_document_of_each_group_stays(spark):
    text = "some words that are said here more than once and then again " * 3
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (9, "quite another text with its own words", None), (None, text, None), (None, "nobody knows the id of this one", "x"), (7, None, "y"), (8, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    stay = without_near_duplicates(docs)
    assert stay.columns == docs.columns
    ids = sorted((r.doc_id or -1, r.text is None) for r in stay.collect())
    assert ids == [(-1, False), (-1, False), (7, True), (9, False)] or ids == [(-1, False), (3, False), (7, True), (9, False)]
    groups = near_duplicates(docs).collect()
    assert len(groups) == len(rows) and {r.component_id for r in groups if r.doc_id in (3, 5)} == {3}
    assert near_duplicates(docs.limit(0)).count() == 0 and without_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_do_not_replace_each_other(spark):
    text = "some words that are said here more than once and then again " * 3
    rows = [(1, text)] + [(i, t) for i in range(2, 12) for t in (text, f"text {i} has words of its own, {i * 77} of them, like {i * i}")]
    stay = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, stay.collect())) == [rows[0], *rows[2::2]]


def test_groups_of_the_sample_documents(spark, folder):
    texts = dict(tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    prints = {i: fingerprint(t) for i, t in texts.items()}
    component, lows = groups(set(prints.values())), {}
    for i, p in prints.items():
        lows[component[p]] = min(i, lows.get(component[p], i))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in document_groups(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", lows[component[p]]) for i, p in prints.items()}
    assert len(set(lows.values())) < len(texts)
