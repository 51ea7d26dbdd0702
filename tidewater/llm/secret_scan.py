"""Find credentials in texts, and parts of credentials that only count together.

Some strings are secrets by themselves: an assignment to a password-like name,
an access key id, a long hexadecimal string. Others are too common to report:
login names, random-looking keys, web addresses. Those are linked with the
parts around them, by an interval join over each text's parts in order of
position, and reported only next to what makes them usable.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, stored


class Part(NamedTuple):
    """One kind of string to look for.

    Matches don't overlap. A match counts if its group ``group`` (0: all of it)
    has ``least`` characters. ``role`` is what the part gives to a credential;
    a part with ``needs`` counts only where those roles are near.
    """

    kind: str
    pattern: str
    role: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()


_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
PARTS = (
    Part("assign", rf"(?i:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", "secret", 1, 12),
    Part("access", r"AKIA[A-Z0-9]+", "identifier", 0, 18),
    Part("hex", r"[0-9a-f]{16,}+", "secret"),
    Part("login", rf"\b(?i:user|username|login|client_?id){_VALUE}([A-Za-z0-9_.@-]+)", "identifier", 1, 3, ("secret",)),
    Part("key", r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{32,}+={0,2}", "secret", needs=("identifier",)),
    Part("endpoint", r"""\bhttps?://[^\s"'<>|]+""", "endpoint", needs=("identifier", "secret")),
)
#: Parts that are secrets by themselves.
STRONG = tuple(p.kind for p in PARTS if not p.needs)


def _matches(text: Column, number: int, part: Part) -> Column:
    """For each match, the lengths of itself and of the text since the match before."""
    pattern = F.lit(rf"(?s)\G.*?({part.pattern})")
    whole, own, tested = (F.regexp_extract_all(text, pattern, F.lit(i)) for i in (0, 1, part.group + 1))
    found = F.transform(F.arrays_zip(whole.alias("whole"), own.alias("own"), tested.alias("tested")), lambda m, i: F.struct(
        F.lit(number).alias("part"), i.alias("nth"), F.length(m["whole"]).alias("step"), F.length(m["own"]).alias("size"),
        (F.length(m["tested"]) >= part.least).alias("long_enough")))
    return F.when(text.rlike(part.pattern), found)


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Find secrets in each text.

    Returns one row per input row: ``doc`` (the row without its ``text``),
    ``text_hash`` and ``spans``, an array of ``start, part, end, kind`` in order of
    start, then kind as listed in PARTS; positions are in characters, the end
    exclusive. Weak parts are reported if each role they need lies within
    ``scope`` characters and no strong part covers their start. A null text has
    no spans; repeated rows are searched each.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<part:int,nth:int,step:int,size:int,long_enough:boolean>>")
    matches = F.flatten(F.array(*(F.coalesce(_matches(text, n, part), none) for n, part in enumerate(PARTS))))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("doc"), F.xxhash64("text").alias("text_hash"),
                       F.monotonically_increasing_id().alias("row"), matches.alias("matches"))
    rows = rows.select("doc", "text_hash", "row", F.inline_outer("matches"))
    of_part = Window.partitionBy("row", "part").orderBy("nth")
    rows = rows.withColumn("end", F.sum("step").over(of_part)).withColumn("start", F.col("end") - F.col("size")) \
        .where("part IS NULL OR long_enough OR nth = 0")
    hit = F.coalesce("long_enough", F.lit(False))
    at = lambda values: F.element_at(F.array(*(F.lit(v) for v in values)), F.col("part") + 1)
    by_start = Window.partitionBy("row").orderBy("start", "part")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    after = by_start.rowsBetween(1, Window.unboundedFollowing)
    role = at([p.role for p in PARTS])
    near = {r: F.coalesce(F.col("start") - F.max(F.when(hit & (role == r), F.col("end"))).over(before) <= scope, F.lit(False))
            | F.coalesce(F.min(F.when(hit & (role == r), F.col("start"))).over(after) - F.col("end") <= scope, F.lit(False))
            for r in ("identifier", "secret")}
    strong = at([not p.needs for p in PARTS])
    covered = F.coalesce(F.max(F.when(hit & strong, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    linked = at([False] * len(PARTS))
    for r, is_near in near.items():
        linked = linked | (at([r in p.needs for p in PARTS]) & ~is_near)
    rows = rows.select("doc", "text_hash", "row", "start", "part", "end", at([p.kind for p in PARTS]).alias("kind"),
                       (hit & (strong | (~linked & ~covered))).alias("reported"))
    span = F.when(F.col("reported"), F.struct("start", "part", "end", "kind"))
    return rows.groupBy("row").agg(F.first("doc").alias("doc"), F.first("text_hash").alias("text_hash"),
                                   F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def redact(docs: DataFrame, scope: int = 200, mask: str = "[secret]") -> DataFrame:
    """Replace the secrets in ``text`` by ``mask``; all columns stay as they are."""
    # Few texts have any. They are stored, so that Spark knows how few, and moves all texts only if they are many.
    found = stored(find_secrets(docs.select("doc_id", "text"), scope).where(F.size("spans") > 0)
                   .select(F.col("doc.doc_id").alias("id"), "text_hash", "spans").dropDuplicates(["id", "text_hash"]), "secrets")
    rows = docs.select(F.struct("*").alias("doc"))
    text, spans = F.col("doc.text"), F.col("spans")
    rows = rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    done = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto")),
        lambda so_far, s: F.when(s["end"] <= so_far["upto"], so_far).otherwise(F.struct(
            F.concat(so_far["text"], F.when(s["start"] < so_far["upto"], F.lit("")).otherwise(F.concat(
                F.substring(text, (so_far["upto"] + 1).cast("int"), (s["start"] - so_far["upto"]).cast("int")), F.lit(mask)))).alias("text"),
            s["end"].alias("upto"))),
        lambda last: F.concat(last["text"], F.substring(text, (last["upto"] + 1).cast("int"), F.length(text))))
    clean = F.when(spans.isNull(), text).otherwise(done)
    return rows.select(*(clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the strong ones and all spans."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc.doc_id", *map(count, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
