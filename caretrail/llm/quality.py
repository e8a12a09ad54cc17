"""Quality rules for documents, with cross-document line frequency.

Lines that many documents of one source carry are boilerplate: they are
removed, and a document that loses too much of its text that way is rejected.
Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
_WINDOW = 8

# Words a document needs.
MIN_WORDS = 20


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))


def _words(trimmed: Column) -> Column:
    """Without white space at the ends, no piece of a text is empty."""
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE, -1))


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` with n_words, word_chars (characters in words), n_symbols
    (any of # * $ % & | < >), n_dup_lines (lines with a word that equal an
    earlier line) and n_repeat_words (words inside 8-word windows that occur
    twice or more in the text).  Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: _trimmed(x) != "")
    hashed = documents.select(
        "doc_id",
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        _words(_trimmed(text)).alias("words"),
    ).select(
        "doc_id", "n_symbols", "lines",
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    n_windows = F.size("words") - (_WINDOW - 1)
    windows = F.when(
        n_windows > 1,
        F.transform(F.sequence(F.lit(1), n_windows), lambda i: F.xxhash64(F.slice("words", i, _WINDOW))),
    )
    framed = hashed.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window go through the ordering below.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = framed.select(
        "*", F.when(repeats, F.array_sort(F.transform(
            "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered")
    ).drop("windows")
    same = lambda k, x: F.get("ordered", k)["h"] == x["h"]
    starts = F.array_sort(F.transform(
        F.filter("ordered", lambda x, k: F.coalesce(same(k - 1, x), F.lit(False))
                 | F.coalesce(same(k + 1, x), F.lit(False))),
        lambda x: x["i"],
    ))
    placed = ordered.withColumn("starts", starts).drop("ordered")
    covered = F.aggregate(
        F.transform("starts", lambda p, k: F.least(
            F.lit(_WINDOW), F.coalesce(F.get("starts", k + 1) - p, F.lit(_WINDOW)))),
        F.lit(0), lambda total, x: total + x,
    )
    return placed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def boilerplate_lines(documents: DataFrame, max_documents: int = 20, max_shared_percent: int = 50) -> DataFrame:
    """Lines above the frequency limit: (doc_id, lines, n_line_words), the
    positions of a document's boilerplate lines and how many words they hold.

    A line is boilerplate when more than ``max_documents`` documents of its
    source hold it, however often each does.  Documents with the same lines
    throughout are copies of one another and count once.  Documents with over
    ``max_shared_percent`` of their words in such common lines don't count, as
    they may be near copies: what makes a line boilerplate is that documents hold
    it which differ otherwise.  So copies are left to duplicate removal.  Lines are compared without surrounding
    white space and in lower case; lines without a word never count.  A null
    source is one source of its own.
    """
    text = F.coalesce("text", F.lit(""))
    # A hash of its own for each source, null included.
    host = F.xxhash64(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    hashed = documents.where("doc_id is not null").select(
        "doc_id", host.alias("host"),
        F.transform(F.transform(F.split(text, "\n", -1), _trimmed), lambda x: F.struct(
            F.xxhash64(F.lower(x)).alias("hash"), F.size(_words(x)).alias("n_words"))).alias("lines"),
    )
    whole = F.xxhash64(F.transform(F.filter("lines", lambda x: x["n_words"] > 0), lambda x: x["hash"]))
    n_words = F.aggregate("lines", F.lit(0), lambda total, x: total + x["n_words"])
    ensure_checkpoint_dir(documents.sparkSession)
    # Stored, as lines are counted and then looked up: hashing them takes longest.
    lines = hashed.select(
        "doc_id", "host", whole.alias("content"), n_words.alias("all_words"), F.posexplode("lines").alias("position", "line")
    ).select("doc_id", "host", "content", "all_words", "position", "line.*").where("n_words > 0").checkpoint()

    def frequent(rows):
        return (
            rows.select("host", "hash", "content").distinct()
            .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n_documents"))
            .where(F.col("n_documents") > max_documents).select("host", "hash")
        )

    shared = F.sum("n_words").over(Window.partitionBy("doc_id"))
    common = lines.join(frequent(lines), ["host", "hash"], "left_semi").withColumn("shared_words", shared).checkpoint()
    differing = common.where(100 * F.col("shared_words") <= max_shared_percent * F.col("all_words"))
    return common.join(frequent(differing), ["host", "hash"], "left_semi").groupBy("doc_id").agg(
        F.collect_set("position").alias("lines"), F.sum("n_words").alias("n_line_words"))


def quality_report(
    documents: DataFrame, max_documents: int = 20, max_removed_percent: int = 50,
    min_words: int = MIN_WORDS, max_repeat_percent: int = 30,
) -> DataFrame:
    """One row per document row: the text measures, ``base_failed`` (fewer
    than ``min_words`` words or more than ``max_repeat_percent`` of them in
    repeated windows), ``n_boilerplate_words`` and ``kept``.

    A document is kept when it passes the base rules and boilerplate lines
    hold at most ``max_removed_percent`` of its words.  Null texts count as
    empty and fail; other columns are ignored.
    """
    return _report(
        documents, boilerplate_lines(documents, max_documents), max_removed_percent, min_words, max_repeat_percent)


def _report(
    documents: DataFrame, boilerplate: DataFrame, max_removed_percent: int = 50,
    min_words: int = MIN_WORDS, max_repeat_percent: int = 30,
) -> DataFrame:
    """``quality_report`` with the boilerplate lines already found."""
    ensure_checkpoint_dir(documents.sparkSession)
    # Stored: a filter on the verdict would otherwise be pushed into the
    # measures and repeat them for every word.
    measures = text_measures(documents).checkpoint().withColumn(
        "base_failed",
        (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )
    removed = boilerplate.select(F.col("doc_id").alias("_id"), "n_line_words")
    n_removed = F.coalesce("n_line_words", F.lit(0)).cast("long")
    return measures.join(removed, F.col("doc_id") == F.col("_id"), "left").select(
        *measures.columns, n_removed.alias("n_boilerplate_words"),
        (~F.col("base_failed") & (100 * n_removed <= max_removed_percent * F.col("n_words"))).alias("kept"),
    )


def clean_documents(documents: DataFrame, max_documents: int = 20, **limits: int) -> DataFrame:
    """The documents that ``quality_report`` keeps, without their boilerplate
    lines, with the columns of ``documents``.  Rows without an id go."""
    boilerplate = boilerplate_lines(documents, max_documents).checkpoint()
    kept = _report(documents, boilerplate, **limits).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    lines = boilerplate.select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    marked = kept.join(lines, "_id", "left")
    split = F.when(F.col("_lines").isNotNull(), F.split("text", "\n", -1))
    rest = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), F.col("_lines")))
    text = F.when(F.col("_split").isNull(), F.col("text")).otherwise(
        F.concat_ws("\n", F.transform(rest, lambda i: F.get("_split", i))))
    return documents.join(marked, F.col("doc_id") == F.col("_id")).withColumn("_split", split).select(
        *(text.alias(c) if c == "text" else F.col(c) for c in documents.columns))
