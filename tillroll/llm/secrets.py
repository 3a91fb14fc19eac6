"""Secret scan that tells copied examples from credentials of one owner.

Three patterns give the base findings. Each distinct secret is then counted
over the whole corpus by owner and by repository: a value that many owners
hold is an example copied around; one that a single owner holds looks live.
Long opaque tokens match no base pattern; they are reported only where that
count makes them look live.

Everything runs as built-in column functions. Positions are in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns by kind, in the order of the report.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![\w-])(?=[\w-]{32})(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[\w-]+",
}
KINDS = list(PATTERNS)


def _matches(text: Column, kind: str) -> Column:
    """All matches as structs (kind, at, end, value).

    The texts between matches and the matches themselves alternate, so the
    running sum of their lengths gives the positions.
    """
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(found)).alias("gap"), found.alias("hit"))
    none = F.expr("cast(array() as array<struct<kind:int,at:int,end:int,value:string>>)")
    walked = F.aggregate(
        pairs, F.struct(F.lit(0).alias("pos"), none.alias("out")),
        lambda acc, m: F.struct(
            (acc["pos"] + F.length(m["gap"]) + F.length(m["hit"])).alias("pos"),
            F.concat(acc["out"], F.array(F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                (acc["pos"] + F.length(m["gap"])).alias("at"),
                (acc["pos"] + F.length(m["gap"]) + F.length(m["hit"])).alias("end"),
                m["hit"].alias("value")))).alias("out")))["out"]
    if kind == "assign":
        # The value alone is the secret, whatever the name before it.
        walked = F.filter(F.transform(walked, lambda s: s.withField("value", F.regexp_extract(s["value"], ASSIGN, 2))),
                          lambda s: F.length(s["value"]) >= 6)
    return F.when(text.rlike(PATTERNS[kind]), walked).otherwise(none)


def find_secrets(text: Column) -> Column:
    """Every candidate of a text, null counting as empty; opaque ones only outside base findings."""
    text = F.coalesce(text, F.lit(""))
    base = F.concat(*[_matches(text, k) for k in KINDS[:-1]])
    extra = F.filter(_matches(text, "opaque"),
                     lambda o: ~F.exists(base, lambda s: (s["at"] < o["end"]) & (o["at"] < s["end"])))
    return F.concat(base, extra)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
         repository: str = "lang", shared_owners: int = 2) -> DataFrame:
    """One row per distinct (id, text): ``doc_id``, ``mark`` and ``spans``.

    ``mark`` is the hash of the text, so that rows which share an id but not a
    text stay apart, and fully repeated rows count as one. A span is (at, kind,
    end, live); ``live`` is true where fewer than ``shared_owners`` owners hold
    the value. A repository is a name within its owner. Null owners and
    repositories count as one owner or repository called null. Documents
    without findings are left out.
    """
    found = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("mark"),
                    F.struct(F.col(owner).alias("o")).alias("owner"),
                    F.struct(F.col(owner).alias("o"), F.col(repository).alias("r")).alias("repository"),
                    find_secrets(F.col(text)).alias("found"))
        .where(F.size("found") > 0).select("doc_id", "mark", "owner", "repository", F.explode("found").alias("s"))
        .select("doc_id", "mark", "owner", "repository", "s.kind", "s.at", "s.end", F.sha2("s.value", 256).alias("secret")),
        "secret_findings")
    # Distinct holders first: a value copied a million times meets as few rows.
    holders = found.groupBy("secret", "owner", "repository").agg(F.count("*").alias("copies"))
    spread = materialize(
        holders.groupBy("secret", "owner").agg(F.count("*").alias("repositories"), F.sum("copies").alias("copies"))
        .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
                               F.sum("copies").alias("copies")), "secret_spread")
    judged = found.join(spread, "secret").withColumn("live", F.col("owners") < shared_owners)
    reported = judged.where(F.col("live") | (F.col("kind") < len(KINDS) - 1))
    return reported.groupBy("doc_id", "mark").agg(
        F.array_sort(F.collect_set(F.struct("at", "kind", "end", "live"))).alias("spans"))


def _named(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["at"], s["end"])), ",")


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``mask``; copied examples stay.

    An assignment loses its name along with its value. Null texts stay null.
    """
    live = scan(docs).select(
        F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"),
        F.filter("spans", lambda s: s["live"]).alias("__spans")).where(F.size("__spans") > 0)
    text, spans = docs["text"], live["__spans"]
    cut = F.aggregate(
        spans, F.struct(F.lit(0).alias("pos"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["pos"], s["end"]).alias("pos"),
            F.when(s["at"] >= acc["pos"],
                   F.concat(acc["out"], F.substring(text, acc["pos"] + 1, s["at"] - acc["pos"]), F.lit(mask)))
            .otherwise(acc["out"]).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["pos"] + 1, F.length(text))))
    joined = docs.join(live, docs["doc_id"].eqNullSafe(live["__id"]) & (F.xxhash64(docs["text"]) == live["__mark"]), "left")
    return joined.select(*[
        F.when(spans.isNotNull(), cut).otherwise(text).alias("text") if c == "text" else docs[c]
        for c in docs.columns])


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and positions of the base findings, and all spans reported.

    ``n_live`` counts the spans whose value a single source holds.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = scan(docs).withColumnRenamed("doc_id", "id")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    rows = docs.select("doc_id", F.xxhash64("text").alias("row_mark"))
    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_mark") == F.col("mark")), "left")
    whole = joined.withColumn("spans", F.coalesce("spans", F.expr(
        "cast(array() as array<struct<at:int,kind:int,end:int,live:boolean>>)")))
    return whole.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:-1]],
        F.sha2(_named(F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)), 256).alias("base_sha256"),
        _named(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
