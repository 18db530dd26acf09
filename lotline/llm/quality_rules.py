"""Quality rules: base counts of a text, and its likeness to trusted text by hashed n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of bins. The bins' shares in
trusted documents and in the whole corpus are two multinomials; a document's score is the mean log
ratio of the two over its n-grams. Text made of what trusted documents hardly contain scores far below
zero, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.tables import settle, table

BINS = 1 << 16
TRUSTED_ROWS = 20_000
THRESHOLD = -0.15
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """Array of the text's runs of anything but white space; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` to rows with ``words``: words inside 3-word windows that occur twice or more.

    A window is known by its hash. Only texts that hold one twice have their windows sorted, which puts equal
    ones side by side. In text order, each repeated window then adds the words that the one before it does not cover.
    """
    docs = docs.withColumn("__hashes", F.transform("words", lambda word: F.xxhash64(word)))
    docs = docs.withColumn("__windows", F.transform(
        F.slice("__hashes", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get("__hashes", i + 1), F.get("__hashes", i + 2))))
    docs = docs.withColumn("__sorted", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))))
    docs = docs.withColumn("__places", F.sort_array(F.transform(
        F.filter("__sorted", lambda x, k: (F.get("__sorted", k - 1)["window"] == x["window"])
                 | (F.get("__sorted", k + 1)["window"] == x["window"])), lambda x: x["at"])))
    steps = F.transform("__places", lambda at, k: F.least(F.lit(3), at - F.coalesce(F.get("__places", k - 1), F.lit(-3))))
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda sum_, step: sum_ + step)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def base_counts(docs: DataFrame) -> DataFrame:
    """Counts of each whole text of (doc_id, text); a null text counts as an empty one.

    n_words; word_chars: characters in words; n_symbols; n_dup_lines: lines with a word that equal an
    earlier line; n_repeat_words: words in 3-word windows that the text holds twice or more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.select("doc_id", words_of(F.col("text")).alias("words"), F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                          lines.alias("lines"))
    return _repeated_words(counted).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words")


def _grams(docs: DataFrame, bins: int) -> DataFrame:
    """One row with a ``bin`` for every word and every pair of neighbouring words."""
    kept = [c for c in docs.columns if c != "text"]
    words = docs.select(*kept, words_of(F.col("text")).alias("__words")).filter(F.size("__words") > 0)
    places = words.select(*kept, "__words", F.explode(F.sequence(F.lit(0), F.size("__words") - 1)).alias("__at"))
    word = F.get("__words", F.col("__at"))
    pair = F.xxhash64(word, F.get("__words", F.col("__at") + 1))
    return places.select(*kept, F.explode(F.array(F.pmod(F.xxhash64(word), F.lit(bins)), F.pmod(pair, F.lit(bins)))).alias("bin"))


def log_ratios(docs: DataFrame, trusted: DataFrame, bins: int = BINS) -> DataFrame:
    """(bin, ratio): log of the bin's share in trusted documents over its share in all documents.

    ``trusted`` names documents by doc_id. Both multinomials are smoothed by half a count a bin. Without words
    in trusted documents nothing is known about any bin, and every ratio is 0.
    """
    flagged = docs.select("doc_id", "text").join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    # One row for each bin, kept so that the totals need no second pass over the texts.
    counts = settle(_grams(flagged.select("text", "good"), bins).groupBy("bin").agg(
        F.count("*").alias("all"), F.count("good").alias("good")))
    totals = counts.agg(F.sum("all").alias("sum_all"), F.sum("good").alias("sum_good"))

    def share(count: str, total: str) -> Column:
        return (F.col(count) + 0.5) / (F.col(total) + 0.5 * bins)

    return counts.crossJoin(F.broadcast(totals)).select(
        "bin", F.when(F.col("sum_good") > 0, F.log(share("good", "sum_good") / share("all", "sum_all"))).otherwise(0.0).alias("ratio"))


def likeness(docs: DataFrame, ratios: DataFrame, bins: int = BINS) -> DataFrame:
    """(doc_id, likeness): mean log ratio of a text's n-grams. Texts without words have no row."""
    return (_grams(docs.select("doc_id", "text"), bins).join(F.broadcast(ratios), "bin")
            .groupBy("doc_id").agg(F.round(F.avg("ratio"), 9).alias("likeness")))


def trusted_documents(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Documents labelled good and not toxic; the ``rows`` first ones in a hashed order."""
    return (labels.filter("quality = 1 and toxic = 0").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Base counts, likeness to trusted text, and whether each document of (doc_id, text) is kept.

    A document fails the base rules with under 50 words, or when over half of its words lie in repeated
    windows. Others are kept from ``threshold`` on, and all of them where no document is trusted. Null and empty
    texts fail. Extra columns are ignored. Rows that share a doc_id share one likeness.
    """
    docs = docs.select("doc_id", "text")
    scores = likeness(docs, log_ratios(docs, trusted_documents(labels)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (base_counts(docs).join(scores, "doc_id", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("likeness") >= threshold, F.lit(False))))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
