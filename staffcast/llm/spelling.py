"""Grouping spelling variants: words one letter apart, each pointing to a far more frequent form.

If two words differ by one letter, one half of either is found unchanged in the other. So a search matches a half exactly
and then goes on across the other half with one error allowed, in an index that has a row for every prefix of every word,
sorted by the prefix read backwards (the suffix ranks of the reversed, delimited vocabulary): words that share a prefix
are one interval of rows, and a further letter leads to another interval by rank alone. The same index over reversed words
serves the second half. Both directions are dealt into ranges of the sorted vocabulary; a word visits the ranges that
hold words with its half, mostly one, so neither the vocabulary nor an index of it has to fit in one place.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters and occurrences that a word needs to count, and how many times as frequent its form must be.
MIN_LETTERS, MIN_COUNT, RATIO = 5, 3, 2
#: Words in one range of the index, and words that search together; more take more memory.
RANGE_WORDS, SEARCHES = 50_000, 8192


def document_words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for each run of Latin letters in each text, A to Z in lower case; a null text has none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word"))
    return found.select("doc_id", lower.alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct words (word, n) that are long and frequent enough; counts are added up before they are shuffled."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points in a row, and their lengths."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64), np.array([len(w) for w in words], np.int64)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``counts`` members: each member's group, and its number within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


class PrefixIndex:
    """Intervals of words by their prefix, extended letter by letter. Letters are numbered from 1; 0 ends a word."""

    def __init__(self, words: list[str]):
        points, lengths = _flat(words)
        self.alphabet = np.unique(points)
        letters = np.searchsorted(self.alphabet, points) + 1
        word, length = _spread(lengths + 1)  # one row for each prefix, the empty and the whole one included
        last, following = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
        last[length > 0], following[length < lengths[word]] = letters, letters
        # Ranks by the last letter, the last two, four and so on; a shorter prefix is told apart by its beginning.
        rank, span = last, 1
        while span <= lengths.max(initial=0):
            before = np.zeros_like(rank)
            before[span:] = np.where(length[span:] >= span, rank[:-span], 0)
            rank, span = np.unique(rank * (rank.max() + 1) + before, return_inverse=True)[1], 2 * span
        order = np.argsort(rank, kind="stable")
        self.size, self.following = len(order), following[order]
        by_letter = np.argsort(self.following, kind="stable")
        #: The rows by the letter that follows: how many of these lie before a row is that row's place after the letter.
        self.steps = self.following[by_letter] * self.size + by_letter
        self.ended = word[order][by_letter[: len(words)]]

    def numbers(self, points: np.ndarray) -> np.ndarray:
        """Letters as the index numbers them; one that no word has gets a number without rows."""
        at = np.searchsorted(self.alphabet, points)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == points
        return np.where(known, at + 1, len(self.alphabet) + 1)

    def step(self, letter, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty if no word goes on like that."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that follows each interval: the interval's number and the letter. Equal intervals are read once."""
        _, first, own = np.unique(low, return_index=True, return_inverse=True)
        node, offset = _spread((high - low)[first])
        pairs = np.unique(node * (len(self.alphabet) + 1) + self.following[low[first][node] + offset])
        node, letter = np.divmod(pairs, len(self.alphabet) + 1)
        node, letter = node[letter > 0], letter[letter > 0]
        counts = np.bincount(node, minlength=len(first))
        state, offset = _spread(counts[own])
        return state, letter[(np.cumsum(counts) - counts)[own][state] + offset]

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched and an indexed word that differ by one letter after the first ``exact`` ones.

        Of equal edits, such as dropping either of two equal letters in a row, only the last is tried, so no pair repeats.
        """
        points, lengths = _flat(words)
        letters, starts = np.append(self.numbers(points), [0, 0]), np.cumsum(lengths) - lengths
        query, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(self.ended), np.int64)
        wrong = [np.zeros(0, np.int64)] * 4  # searches after their error: word, place in it, interval
        found, at = [(query[:0], query[:0])], 0
        while len(query) or len(wrong[0]):
            going = at < lengths[query]
            here, further = np.where(going, letters[starts[query] + at], 0), letters[starts[query] + at + 1]
            free = np.flatnonzero(at >= exact[query])
            state, letter = self.branches(low[free], high[free])
            other = letter != here[free[state]]
            state, letter = free[state[other]], letter[other]
            after = self.step(letter, low[state], high[state])
            replaced = going[state]
            dropped = free[going[free] & ((at + 1 == lengths[query[free]]) | (further[free] != here[free]))]
            added = [query[state], np.full(len(state), at), *after]
            begun = [wrong, added, [x[replaced] for x in (added[0], added[1] + 1, *after)], [query[dropped], np.full(len(dropped), at + 1), low[dropped], high[dropped]]]
            word, place, first, last = (np.concatenate(parts) for parts in zip(*begun))
            done = place == lengths[word]
            ends = self.step(0, first[done], last[done])
            whole = ends[0] < ends[1]
            found.append((word[done][whole], self.ended[ends[0][whole]]))
            word, place, first, last = (x[~done] for x in (word, place, first, last))
            first, last = self.step(letters[starts[word] + place], first, last)
            wrong = [x[first < last] for x in (word, place + 1, first, last)]
            query, here = query[going], here[going]
            low, high = self.step(here, low[going], high[going])
            query, low, high = (x[low < high] for x in (query, low, high))
            at += 1
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _nearest(words: DataFrame, mirrored: bool, range_words: int) -> DataFrame:
    """For each word, the words that share its first half, or if ``mirrored`` only its second half, and differ by one letter.

    Rows have word, near (how many there are) and best, the most frequent of them; a word has one row for each range it visits.
    """

    def turned(word: str) -> str:
        return word[::-1] if mirrored else word

    ranges = -(-words.count() // range_words) or 1
    spelled = F.reverse("word") if mirrored else F.col("word")
    dealt = stored(words.select(spelled.alias("spelled"), "n").repartitionByRange(ranges, "spelled").select("*", F.spark_partition_id().alias("range")), "spelling")
    edges = dealt.groupBy("range").agg(F.min("spelled").alias("first"), F.max("spelled").alias("last")).toPandas().sort_values("range")
    firsts, lasts, numbers = (edges[c].tolist() for c in ("first", "last", "range"))

    def exact(word: str) -> int:
        return len(word) - len(word) // 2 if mirrored else len(word) // 2

    def visit(batches):
        for batch in batches:
            at, to = [], []
            for i, word in enumerate(batch["spelled"].to_pylist()):
                half = word[: exact(word)]
                visited = range(bisect_left(lasts, half), bisect_right(firsts, half + chr(0x10FFFF)))
                at += [i] * len(visited)
                to += [numbers[r] for r in visited]
            met, to = batch.take(pa.array(at, pa.int64())), pa.array(to, pa.int32())
            own = pa.array(np.asarray(met["range"]) == np.asarray(to))
            yield pa.RecordBatch.from_arrays([met["spelled"], met["n"], to, own], names=["spelled", "n", "range", "own"])

    def search(table: pa.Table) -> pa.Table:
        own = table.filter(table["own"])
        indexed = sorted(zip(map(turned, own["spelled"].to_pylist()), own["n"].to_pylist()))
        count = np.array([n for _, n in indexed])
        index, queries = PrefixIndex([turned(word) for word, _ in indexed]), sorted(table["spelled"].to_pylist())
        rows = []
        for start in range(0, len(queries), SEARCHES):
            block = queries[start : start + SEARCHES]
            query, near = index.one_error(block, np.array([exact(word) for word in block]))
            if mirrored:  # words that share the first half too were met in the other direction
                plain = [turned(word) for word in block]
                new = np.array([not indexed[w][0].startswith(plain[q][: len(plain[q]) // 2]) for q, w in zip(query.tolist(), near.tolist())], bool)
                query, near = query[new], near[new]
            order = np.lexsort((near, -count[near], query))
            query, near = query[order], near[order]
            each, first, size = np.unique(query, return_index=True, return_counts=True)
            rows += [(turned(block[q]), s, count[w], indexed[w][0]) for q, s, w in zip(each.tolist(), size.tolist(), near[first].tolist())]
        word, size, n, form = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(size, pa.int64()), "form_n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string())})

    visits = dealt.mapInArrow(visit, "spelled string, n long, range int, own boolean")
    return visits.groupBy("range").applyInArrow(search, "word string, near long, form_n long, form string")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form (word, root) that each word leads to; every step doubles the distance already followed."""
    links = stored(forms, "spelling")
    further = links.join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")
    if further.isEmpty():
        return links
    moved = links.join(further.select("word", "next"), "word", "left")
    return _roots(moved.select("word", F.coalesce("next", "root").alias("root")))


def variant_forms(words: DataFrame, ratio: int = RATIO, range_words: int = RANGE_WORDS) -> DataFrame:
    """The form of each word of a vocabulary (word, n, each word once), with columns word, form, root, n, n_near and form_n.

    Words are near if one letter added, dropped or replaced turns one into the other. A word's form is its most frequent near
    word, of equally frequent ones the first in code-point order, if that is at least ``ratio`` times as frequent; otherwise
    it has none. ``root`` is where the forms lead in the end, the word itself if it has no form.
    """
    words = stored(words.select("word", "n"), "spelling")
    near = _nearest(words, False, range_words).union(_nearest(words, True, range_words))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    far = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(far, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(far, -F.col("best.n")).alias("form_n")
    )
    found = stored(found, "spelling")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
