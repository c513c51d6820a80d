"""A Merkle manifest of a dataset: one root digest for all documents, and a proof for each of them.

Every document is a leaf. The leaves of a source, in order of their ids, meet in runs of three under a parent, parents
under theirs, up to the source's own root; the roots of all sources meet in the same way. Conditional aggregates spread the
children of a parent into one column per slot: all columns together hash to the parent, and those beside a child's own
slot are its siblings, which are all that is needed to check that child against the root.

Levels are climbed in blocks. A block's rows are shuffled once, sorted by all their ancestors and hashed for several levels;
only one row per block goes on. So no task holds a whole source, however many documents it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.session import stored

FANOUT = 3
#: Levels climbed after one shuffle; a block has FANOUT ** LEVELS leaves.
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    """SHA-256 as 32 bytes; tables hold digests in this form, and hash their hexadecimal text."""
    return F.unhex(F.sha2(text, 256))


def hexadecimal(found: Column | str) -> Column:
    return F.lower(F.hex(found))


def leaf_digest(*fields: Column | str) -> Column:
    """The digest of a row: for each field its length in bytes and its text, or a dash if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``size``; equal rows follow each other.

    Rows are dealt into ranges and counted there, so a group may be far larger than what one task can sort.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = stored(dealt.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")), "manifest")
    ranges = dealt.groupBy(group, "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    earlier = F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(group, "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return dealt.join(ranges, [group, "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def _climb(nodes: DataFrame) -> DataFrame:
    """``node`` replaced by its ancestor LEVELS above, or its group's root if that is nearer; ``path`` has the siblings met."""
    nodes = nodes.withColumns({f"above_{k}": F.floor(F.col("place") / FANOUT**k).cast("long") for k in range(1, LEVELS + 1)})
    nodes = nodes.withColumn("path", F.expr("cast(array() as array<struct<left: binary, right: binary>>)"))
    nothing = F.lit(b"")
    for k in range(1, LEVELS + 1):
        slot = F.col("place") if k == 1 else F.col(f"above_{k - 1}")
        family = Window.partitionBy("group", *(f"above_{up}" for up in range(LEVELS, k - 1, -1)))
        slots = [f"slot_{i}" for i in range(FANOUT)]
        nodes = nodes.withColumn("slot", slot % FANOUT)
        nodes = nodes.withColumns({name: F.max(F.when(F.col("slot") == i, F.col("node"))).over(family) for i, name in enumerate(slots)})
        beside = [F.concat(*(F.when(on, F.coalesce(name, nothing)).otherwise(nothing) for name, on in zip(slots, side))) for side in (
            [F.lit(i) < F.col("slot") for i in range(FANOUT)], [F.lit(i) > F.col("slot") for i in range(FANOUT)])]
        parent = digest(hexadecimal(F.concat(*(F.coalesce(name, nothing) for name in slots))))
        more = F.col("size") > FANOUT ** (k - 1)  # the group still has several nodes here
        step = F.array(F.struct(beside[0].alias("left"), beside[1].alias("right")))
        nodes = nodes.withColumns({"path": F.when(more, F.concat("path", step)).otherwise(F.col("path")), "node": F.when(more, parent).otherwise(F.col("node"))})
        nodes = nodes.drop("slot", *slots)
    return nodes.drop(*(f"above_{k}" for k in range(1, LEVELS)))


def _to_roots(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (group, place, size, node and others) with the ``path`` to their root and what ``finish`` adds to a group's root."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return finish(nodes)
    climbed, block = stored(_climb(nodes), "manifest"), FANOUT**LEVELS
    tops = climbed.where(F.col("place") % block == 0)
    tops = tops.select("group", F.col(f"above_{LEVELS}").alias("place"), F.ceil(F.col("size") / block).cast("long").alias("size"), "node")
    above = _to_roots(tops, finish).withColumnsRenamed({"place": f"above_{LEVELS}", "path": "further"}).drop("size", "node")
    joined = climbed.join(above, ["group", f"above_{LEVELS}"])
    return joined.withColumn("path", F.concat("path", "further")).drop("further", f"above_{LEVELS}")


def _root(nodes: DataFrame) -> DataFrame:
    """The root of a group that has come down to one node."""
    return nodes.withColumns({"path": F.expr("cast(array() as array<struct<left: binary, right: binary>>)"), "root": F.col("node")})


def _across_groups(nodes: DataFrame) -> DataFrame:
    """The root over all groups, for groups that have each come down to one node."""
    roots = numbered(nodes.select(F.lit(0).alias("group"), F.col("group").alias("own"), "node"), "group", "own")
    found = _to_roots(roots, _root).select(F.col("own").alias("group"), "path", "root")
    return nodes.join(found, "group").withColumn("subroot", F.col("node"))


def proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf and any others) with ``subroot``, ``root`` and ``path``, the siblings on the way up.

    ``leaf`` is a digest, see ``leaf_digest``. A null source comes first, and a null id first in its source. Repeated rows are
    leaves of their own. An empty table has no root and no rows.
    """
    held = F.struct(*leaves.columns).alias("held")
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = stored(leaves.select(group.alias("group"), "doc_id", F.col("leaf").alias("node"), held), "manifest")
    found = _to_roots(numbered(rows, "group", "doc_id", "node"), _across_groups)
    return found.select("held.*", "subroot", "root", "path")


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, F.col(leaf), lambda node, beside: digest(F.concat(hexadecimal(beside["left"]), hexadecimal(node), hexadecimal(beside["right"]))))


def audit(docs: DataFrame, received: str) -> DataFrame:
    """Checks the texts in column ``received`` against the manifest of ``docs``, without any other document at hand.

    One row per document: doc_id, leaf, subroot, root, proof_sha256 (the digest of its siblings from the leaf up),
    folded_root, made of the received text, and whether it is the root. Digests are hexadecimal.
    """
    own = leaf_digest(*FIELDS)
    now = F.when(F.col(received).eqNullSafe(F.col("text")), F.lit(None)).otherwise(leaf_digest(*(received if f == "text" else f for f in FIELDS)))
    found = proofs(docs.select("source", "doc_id", own.alias("leaf"), now.alias("now"))).withColumn("now", F.coalesce("now", "leaf"))
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(hexadecimal(beside["left"]), hexadecimal(beside["right"]))), "")
    found = found.withColumn("folded", folded_root("now"))
    return found.select(
        "doc_id", *(hexadecimal(c).alias(c) for c in ("leaf", "subroot", "root")), F.sha2(siblings, 256).alias("proof_sha256"),
        hexadecimal("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
