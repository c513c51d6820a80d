"""Secret scans: finding credentials in documents and masking them, with Spark's own functions only.

Named secrets, access keys and long hexadecimal keys count wherever they stand. Other parts of a credential are weak
signs alone: a user or client name, a long random-looking token, an endpoint. They are joined by position within a
scope of nearby characters, and count only where complementary parts stand together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.text import read_documents
from staffcast.session import stored

#: Kinds that count alone, in the order of reports: pattern, and the fewest characters of the secret inside a match.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
ASSIGNED_CHARACTERS = 12
#: Kinds that count only beside others: identifiers, unnamed secrets of mixed characters, and endpoints.
#: An unnamed secret has 32 characters or more. A line of an encoded attachment, which has another such line right before
#: or after it, and encoded data that is announced as such are none.
WEAK = {
    "id": r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/])(?<![A-Za-z0-9+/]{40}\r?\n)(?<!base64,)(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}+(?!\r?\n[A-Za-z0-9+/]{40})",
    "endpoint": r"""(?i)\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}|(?<![a-z0-9.-])[a-z0-9-]++(?=\.)[a-z0-9.-]*+(?<=[a-z0-9-]):[0-9]{2,5}\b""",
}
#: Which part of a credential each kind is.
IDENTIFIERS, SECRETS = ("access", "id"), ("assign", "hex", "key")
#: Characters between two parts of one credential at most.
SCOPE = 200
MASK = "[REDACTED]"


def _matches(kind: int, pattern: str) -> Column:
    """The matches of a pattern from left to right: their lengths, and those of the text before each since the last."""
    text = F.col("scanned")

    def part(match: Column, gap: Column) -> Column:
        secret = F.length(F.regexp_extract(match, pattern, 2)) >= ASSIGNED_CHARACTERS if pattern == ASSIGN else F.lit(True)
        return F.struct(F.length(gap).alias("gap"), F.length(match).alias("length"), secret.alias("fits"))

    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), part)
    placed = F.transform(found, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["length"].alias("length"), m["fits"].alias("fits")))
    matches = F.filter(placed, lambda m: m["length"].isNotNull())  # the text after the last match has none
    return F.when(text.rlike(pattern), matches).otherwise(F.array())


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` and ``spans``, its secrets from left to right.

    A span has its kind, start and end in characters, and ``reach``, the furthest end of the spans before it. Base kinds are found leftmost and without overlaps in each kind.
    A null or empty text has none. Repeated rows are repeated.
    """
    kinds = [*STRONG, *WEAK]
    scanned = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("scanned"))
    matches = F.concat(*(_matches(k, pattern) for k, pattern in enumerate((STRONG | WEAK).values())))
    rows = stored(scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("scanned").alias("text_hash"), matches.alias("matches")), "secrets")
    before = Window.partitionBy("row", "kind").orderBy("i")
    parts = rows.where(F.size("matches") > 0).select("row", F.inline("matches")).withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
    parts = parts.where("fits").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    parts = stored(parts, "secrets")

    def among(*names: str) -> Column:
        return F.col("kind").isin(*(kinds.index(name) for name in names))

    weak = parts.where(among(*WEAK)).withColumn("place", F.explode(F.expr(f"sequence(start div {SCOPE} - 1, (end + {SCOPE}) div {SCOPE})")))
    # The scope runs from a part's start or end, whichever is nearer, so both places count.
    places = F.explode(F.expr(f"array_distinct(array(start div {SCOPE}, end div {SCOPE}))")).alias("place")
    other = parts.select("row", F.col("start").alias("from"), F.col("end").alias("to"), places, among(*IDENTIFIERS).alias("is_id"), among(*SECRETS).alias("is_secret"))
    near = weak.join(other, ["row", "place"]).where(f"from <= end + {SCOPE} and to >= start - {SCOPE} and (to <= start or from >= end)")
    beside = near.groupBy("row", "kind", "start", "end").agg(F.bool_or("is_id").alias("id"), F.bool_or("is_secret").alias("secret"))
    linked = beside.where((among("id") & F.col("secret")) | (among("key") & F.col("id")) | (among("endpoint") & F.col("id") & F.col("secret")))
    spans = parts.where(among(*STRONG)).union(linked.select(*parts.columns))
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    span = F.struct("start", "kind", "end", F.coalesce(F.max("end").over(earlier), F.lit(0)).cast("long").alias("reach"))
    named = f"transform(sort_array(spans), s -> named_struct('kind', array({', '.join(map(repr, kinds))})[s.kind], 'start', s.start, 'end', s.end, 'reach', s.reach))"
    spans = spans.select("row", span.alias("span")).groupBy("row").agg(F.collect_list("span").alias("spans")).select("row", F.expr(named).alias("spans"))
    return rows.select("row", "doc_id", "text_hash").join(spans, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", F.array()).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents with all their columns; each stretch of characters that belongs to a secret becomes a mask."""
    found = find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    stays = F.expr("filter(spans, s -> s.reach <= s.start)").alias("stays")  # text from each reach to the start, and after the last end
    found = found.select(F.col("doc_id").alias("id"), "text_hash", stays, F.expr("array_max(spans.end)").alias("last"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("own_hash"))
    joined = whole.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    masked = F.expr(f"concat(array_join(transform(stays, s -> substring(doc.text, int(s.reach + 1), int(s.start - s.reach))), '{MASK}'), '{MASK}', substring(doc.text, int(last + 1)))")
    text = F.when(F.col("last").isNull(), F.col("doc.text")).otherwise(masked)
    return joined.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many secrets of each base kind it holds, and where all secrets stand."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base = f"filter(spans, s -> s.kind in ({', '.join(map(repr, STRONG))}))"
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in STRONG]
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(F.expr(listed(base)), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans")
    )
