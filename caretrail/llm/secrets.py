"""Passwords and keys in texts, told from examples by who uses them.

A value that only one owner's documents hold may be a live credential.  A value
that stands in the documents of many owners was copied around: it is an example.
So candidates are looked for generously, counted over the whole corpus by
distinct owners and repositories, and only then believed.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import small_side
from .text import prepare_session

# What is looked for: kind, pattern, the group that holds the value, and its
# smallest length.  Matches of a kind never overlap; those too short are dropped
# after matching, so that what they cover is not searched again.
_RUN = "[A-Za-z0-9+/_.=-]+"
ASSIGNMENT = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
KINDS = [
    ("assign", f"{ASSIGNMENT}{_RUN}", 8),
    # A run that is too short holds no longer one, so these state their length.
    ("access", "AKIA[A-Z0-9]{12,}+", 16),
    ("hex", "(?<![0-9a-f])[0-9a-f]{32,}+", 32),
    ("key", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", 20),
]
BASE_KINDS = ("assign", "access", "hex")


def _places(text: Column, kind: int) -> Column:
    """Each match of a kind as (kind, characters since the last match, its
    length, hash of its value, whether it looks like a credential)."""
    _, pattern, shortest = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    head = F.lit(f"^{ASSIGNMENT}")

    def place(match, gap):
        value = F.regexp_replace(match, head, F.lit("")) if kind == 0 else match
        count = lambda symbols: F.char_length(F.regexp_replace(match, f"[^{symbols}]", ""))
        # Machine-made: letters and many digits, not words joined by dashes.
        looks = F.lit(True) if kind < 3 else (count("0-9") >= 5) & (count("A-Za-z") >= 5) & (count("+/_-") <= 3)
        return F.struct(
            F.lit(kind).alias("kind"), F.char_length(gap).alias("gap"), F.char_length(match).alias("length"),
            F.md5(value.cast("binary")).alias("value"), ((F.char_length(value) >= shortest) & looks).alias("valid"))

    places = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(found), F.lit(0))), place)
    return F.when(text.rlike(pattern), places)


def find_secrets(
    documents: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """(doc_id, base, added, n_copied) for every row of ``documents``.

    ``base`` lists the spans (start, kind, end) that the three fixed patterns
    find: assignments to a password, secret, token or key, access key ids, and
    long hexadecimal strings.  ``added`` lists further machine-made strings (kind
    number 3) whose value stands in the documents of at most ``max_owners``
    owners and ``max_repositories`` repositories and that no base span touches.
    ``n_copied`` counts the base spans whose value is more common than that.
    Spans are in characters, end exclusive, in order.

    Null texts and texts without a secret have empty lists.  Null owners and
    repositories count as one each.  Repeated rows are each reported; they are
    the same repository.
    """
    prepare_session(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    empty = F.array().cast("array<struct<kind:int,gap:int,length:int,value:string,valid:boolean>>")
    # The stored rows keep their order, so their numbers are stable.
    rows = documents.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.concat(*(F.coalesce(_places(text, k), empty) for k in range(len(KINDS)))).alias("places"),
    ).checkpoint().withColumn("row", F.monotonically_increasing_id())

    # A match ends where all gaps and matches up to it end.
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    matches = (
        rows.where(F.size("places") > 0)
        .select("row", "owner", "repository", F.posexplode("places").alias("place", "match"))
        .select("row", "owner", "repository", "place", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .where("valid").withColumn("start", F.col("end") - F.col("length"))
    )
    copied = (
        matches.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
        .where((F.col("owners") > max_owners) | (F.col("repositories") > max_repositories))
        .select("value", F.lit(True).alias("copied")).checkpoint()
    )
    span = F.struct(F.col("start").cast("long").alias("start"), "kind", F.col("end").cast("long").alias("end"))
    is_base = F.col("kind") < len(BASE_KINDS)
    spans = (
        matches.join(small_side(copied), "value", "left")
        .groupBy("row").agg(
            F.array_sort(F.collect_list(F.when(is_base, span))).alias("base"),
            F.array_sort(F.collect_list(F.when(~is_base & F.col("copied").isNull(), span))).alias("more"),
            F.count_if(is_base & F.col("copied")).alias("n_copied"))
    )
    touches = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return rows.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"),
        F.coalesce(F.filter("more", lambda s: ~touches(s)), none).alias("added"),
        F.coalesce("n_copied", F.lit(0)).cast("long").alias("n_copied"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(name) for name, *_ in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
