"""Quality rules for documents, with lines that recur across a host's documents.

All of it is DataFrame expressions. Lines are normalised and hashed, the different
documents of each line and host are counted, lines above the limit are removed,
and a document that loses most of its text with them is rejected.

Copies of one document count once, or their own text would pass for furniture.
They are told by what a document holds besides its common lines: min-hashes of its
three-word windows, in bands, lead each copy to the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.session import materialize

#: A line in more documents of one host than this is furniture, not content.
MAX_DOCUMENTS = 100
#: Documents that differ in at most one part of this many are at least 80 % alike,
#: so they are compared by their whole text.
COPY_PARTS = 9
#: 10 bands of 3 min-hashes: copies of similarity 0.85 share none with a chance of 7 in 100,000.
BANDS, BAND_HASHES = 10, 3
#: A document is rejected if frequent lines hold more than this share of its characters.
MAX_REMOVED_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_BLANKS = " \t\n\x0b\x0c\r"


def _visible(text: Column) -> Column:
    """Characters of `text` that lie in words."""
    return F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and spacing."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"[\x20\x09-\x0D]+", " ")
    return F.xxhash64(F.btrim(plain))


def _text_key(text: Column) -> Column:
    """Tells rows with the same doc_id and different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _host() -> Column:
    return F.coalesce("source", F.lit(""))


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each row of `docs` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    rows = docs.select(
        "doc_id",
        _text_key(F.col("text")).alias("text_key"),
        _visible(text).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(trimmed == "", F.array().cast("array<bigint>"))
        .otherwise(F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
        .alias("words"),
    )
    rows = rows.select(
        "doc_id", "text_key", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") > 2,
            F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)])),
        ).alias("windows"),
    )
    # Windows sorted with their places: those equal to a neighbour are repeated.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    rows = rows.withColumn("sorted", F.when(repeats, placed)).drop("windows")
    same = lambda s, i: F.get("sorted", i)["h"] == s["h"]
    places = F.transform(F.filter("sorted", lambda s, i: F.coalesce(same(s, i - 1), F.lit(False)) | F.coalesce(same(s, i + 1), F.lit(False))), lambda s: s["i"])
    rows = rows.withColumn("places", F.sort_array(places)).drop("sorted")
    covered = F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("places")


def _copy_families(docs: DataFrame, common: DataFrame) -> DataFrame:
    """The family (a text key) of each host's texts that resemble others in all but their `common` lines."""
    page = ["host", "text_key"]
    marked = common.groupBy(page).agg(F.collect_set("line").alias("common"), F.sum("chars").alias("chars"), F.first("doc_chars").alias("doc_chars"))
    texts = docs.select(_host().alias("host"), _text_key(F.col("text")).alias("text_key"), "text").join(marked, page)
    whole = COPY_PARTS * (F.col("doc_chars") - F.col("chars")) <= F.col("doc_chars")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", line_hash(x))), "\n")
    words = F.split(F.btrim(F.when(whole, F.col("text")).otherwise(own), F.lit(_BLANKS)), r"[\x20\x09-\x0D]+")
    texts = texts.select(*page, words.alias("words"))
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)])
    windows = texts.select(*page, F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))), window)).alias("window"))
    least = windows.groupBy(page).agg(*[F.min(F.xxhash64("window", F.lit(k))).alias(f"h{k}") for k in range(BANDS * BAND_HASHES)])
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"h{b * BAND_HASHES + k}" for k in range(BAND_HASHES)]) for b in range(BANDS)])
    buckets = materialize(least.select(*page, bands.alias("bands"))).select(*page, F.explode("bands").alias("band"))
    shared = buckets.groupBy("host", "band").agg(F.min("text_key").alias("family"), F.count("*").alias("n")).where("n > 1").drop("n")
    return buckets.join(shared, ["host", "band"]).groupBy(page).agg(F.min("family").alias("family"))


def frequent_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Per row of `docs` (doc_id, source, text) that holds frequent lines: their hashes and characters."""
    rows = docs.select(
        "doc_id", _text_key(F.col("text")).alias("text_key"), _host().alias("host"),
        _visible(F.col("text")).alias("doc_chars"), F.split("text", "\n").alias("lines"),
    )
    rows = rows.select("doc_id", "text_key", "host", "doc_chars", F.explode_outer("lines").alias("line"))
    rows = rows.select("doc_id", "text_key", "host", "doc_chars", line_hash(F.col("line")).alias("line"), _visible(F.col("line")).alias("chars"))
    held = rows.where("chars > 0").groupBy("host", "line", "doc_id", "text_key").agg(F.sum("chars").alias("chars"), F.max("doc_chars").alias("doc_chars"))
    held = materialize(held)
    in_many = held.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents)
    common = materialize(held.join(in_many.select("host", "line"), ["host", "line"]))
    pages = common.groupBy("host", "line", "text_key").agg(F.first("chars").alias("chars"), F.first("doc_chars").alias("doc_chars"))
    different = pages.join(_copy_families(docs, pages), ["host", "text_key"], "left").select("host", "line", F.coalesce("family", "text_key").alias("family")).distinct()
    frequent = different.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents).select("host", "line")
    return common.join(frequent, ["host", "line"]).groupBy("doc_id", "text_key").agg(F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines"))


def judge_quality(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Measures and verdict of each row of `docs` (doc_id, source, text).

    Null and empty texts have no words and fail the base rule. A null source is a
    host of its own. Repeated rows count as one document and get the same verdict.
    """
    # Stored, since a filter on the verdict would else be pushed below the array steps and repeat them.
    measured = materialize(text_measures(docs)).join(frequent_lines(docs, max_documents), ["doc_id", "text_key"], "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.coalesce(F.col("removed_chars") > MAX_REMOVED_SHARE * F.col("word_chars"), F.lit(False))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & ~depleted})


def clean_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The accepted rows of `docs`, without their frequent lines; columns as before.

    `n_chars` follows the new text.
    """
    row_id = F.coalesce("doc_id", F.lit(-1)).alias("__id")
    kept = judge_quality(docs, max_documents).where("kept")
    verdicts = kept.select(row_id, F.col("text_key").alias("__key"), F.col("removed_lines").alias("__removed")).dropDuplicates(["__id", "__key"])
    keyed = docs.select("*", row_id, _text_key(F.col("text")).alias("__key")).join(verdicts, ["__id", "__key"])
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("__removed", line_hash(x)))
    keyed = keyed.withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
    return keyed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(columns)
