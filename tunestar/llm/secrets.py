"""Credentials in texts, told apart by how many owners share them, in Spark's own functions.

Patterns find candidates with their places.  The hash of each candidate's value is counted
over the whole corpus by distinct documents and owners: a value that several owners have is a
copied example, one that stays with its owner looks live.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import gathered, stored

# Kind, pattern, group that holds the value, and the least length of that value.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*", 0, 40),
    ("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    ("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    ("google", r"\bAIza[A-Za-z0-9_-]{35,}", 0, 39),
    ("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", 0, 24),
    ("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
    ("url", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]++:([^\s/:@]{6,}+)@", 1, 6),
]
BASE_KINDS = 3
SPAN = "struct<start:int,rank:int,end:int,kind:string,value_hash:string>"


def matches(text: Column, rank: int) -> Column:
    """Places and value hashes of one kind, leftmost and without overlaps, in code points."""
    kind, pattern, group, least = KINDS[rank]
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("before"), whole.alias("whole"), value.alias("value"))

    def add(at: Column, m: Column) -> tuple[Column, Column]:
        begin = at + F.length(m["before"])
        end = begin + F.length(m["whole"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.sha2(m["value"], 256).alias("value_hash"))
        return end, F.when(F.length(m["value"]) >= least, F.array(span)).otherwise(none)
    return F.when(text.rlike(pattern), gathered(parts, F.lit(0), none, add)).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 example_owners: int = 3) -> DataFrame:
    """(id, spans) of every document: start, end, kind, value_hash, documents, owners, live.

    Spans are sorted by start, then kind.  A value is live while fewer than ``example_owners``
    distinct owners have it; documents without an owner count as one owner together.  NULL and
    empty texts have no spans.  Repeated rows repeat their result and count as one document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), text.alias("text"))
                   .select("id", "owner", F.array_sort(F.concat(*[matches(F.col("text"), k) for k in range(len(KINDS))])).alias("spans")), "secrets")
    values = found.where(F.size("spans") > 0).select("id", "owner", F.explode("spans.value_hash").alias("value_hash")).distinct()
    owners = values.groupBy("value_hash", "owner").agg(F.countDistinct("id").alias("n")).groupBy("value_hash").agg(
        F.sum("n").alias("documents"), F.count(F.lit(1)).alias("owners"))
    known = (values.select("id", "value_hash").distinct().join(owners, "value_hash").groupBy("id").agg(F.map_from_entries(
        F.collect_list(F.struct("value_hash", F.struct("documents", "owners")))).alias("known")))
    use = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["rank"].alias("rank"), s["value_hash"].alias("value_hash"),
        F.col("known")[s["value_hash"]]["documents"].alias("documents"), F.col("known")[s["value_hash"]]["owners"].alias("owners"),
        (F.col("known")[s["value_hash"]]["owners"] < example_owners).alias("live")))
    return (found.alias("f").join(known.alias("k"), F.col("f.id").eqNullSafe(F.col("k.id")), "left")
            .select(F.col("f.id").alias(id_col), use.alias("spans")))


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every given span replaced by ``mask``; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))
    return F.aggregate(F.array_sort(spans), start, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
