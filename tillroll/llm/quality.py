"""Quality rules: plain text measures and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams are compared: one counted on trusted
documents, one on the whole corpus. Both count each distinct line once: text
that is copied often would otherwise make its own words look unlike the trusted
set. A document's score is the mean log ratio of its n-grams, so length doesn't
matter. Text that reads like the trusted set
scores near zero; markup debris, shouting and tables score far below.

Everything runs as column functions and DataFrame-based estimators in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Words per n-gram.
NGRAM = 1
#: n-grams are hashed into this many buckets; the count tables have that size whatever the corpus.
BUCKETS = 32_768
#: Trusted documents that are used at most, those with the smallest hash of their id.
TRUSTED_AT_MOST = 20_000
#: Added to each count, so that no n-gram is impossible.
SMOOTHING = 1.0
#: Documents with a lower score are rejected.
LEAST_SCORE = -0.45
_SPACES = "\t\n\x0b\f\r"


def _replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of the characters replaced; replace() scans bytes, translate() looks up each character."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(by)), characters, text)


def split_words(text: Column) -> Column:
    """Maximal runs of characters other than space and \\t to \\r; no words for null."""
    spaced = _replaced(F.coalesce(text, F.lit("")), _SPACES, " ")
    parts = F.split(spaced, " ", -1)
    gaps = spaced.contains("  ") | spaced.startswith(" ") | spaced.endswith(" ") | (spaced == "")
    return F.when(gaps, F.array_remove(parts, "")).otherwise(parts)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside a three-word window that the text has twice or more."""
    window = F.transform(F.sequence(F.lit(0), F.size("words") - 3),
                         lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    docs = docs.withColumn("windows", F.when(F.size("words") >= 3, window).otherwise(F.expr("cast(array() as array<long>)")))
    docs = docs.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = lambda k: F.get("ordered", k)["h"]
    twice = F.filter(
        F.transform("ordered", lambda x, k: F.when((x["h"] == F.when(k > 0, at(k - 1))) | (x["h"] == at(k + 1)), x["i"])),
        lambda i: i.isNotNull())
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2))))
    return docs.withColumn("n_repeat_words", F.coalesce(F.when(F.col("ordered").isNotNull(), F.size(covered)), F.lit(0)))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``words``, word, symbol and repetition counts, and ``base_failed``.

    Failed are texts under 50 words, and those with over half of their words in
    repeated windows. Null counts as an empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("words", split_words(F.col(text))).withColumn("lines", lines)
    return _repeated_words(docs).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(_replaced(whole, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.col("n_repeat_words").cast("long"),
    }).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).drop(
        "lines", "windows", "ordered")


def with_ngrams(docs: DataFrame) -> DataFrame:
    """Adds ``features``, the counts of hashed n-grams of ``words``, and ``n_grams``, their number."""
    grams = "words"
    if NGRAM > 1:
        grams = "grams"
        docs = NGram(n=NGRAM, inputCol="words", outputCol=grams).transform(docs)
    return HashingTF(numFeatures=BUCKETS, inputCol=grams, outputCol="features").transform(docs).withColumn(
        "n_grams", F.greatest(F.size("words") - (NGRAM - 1), F.lit(0)))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """(words, good) for each distinct line of ``docs`` (text, good); ``good`` if any row with the line is."""
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("line"), "good")
    return lines.groupBy("line").agg(F.max("good").alias("good")).select(split_words(F.col("line")).alias("words"), "good")


def fit_multinomials(docs: DataFrame, trusted: DataFrame) -> tuple[NaiveBayesModel, float] | None:
    """The n-gram frequencies of the corpus (class 0) and of its trusted documents (class 1).

    ``docs`` has (doc_id, text), ``trusted`` doc_id. Every document counts in
    the corpus, but a line that several documents share counts once. The second part is the mean log ratio of the trusted documents.
    None if ``docs`` holds no trusted document with an n-gram.
    """
    chosen = materialize(trusted.select(F.col("doc_id").alias("good")).where("good is not null").distinct().orderBy(
        F.xxhash64("good"), "good").limit(TRUSTED_AT_MOST), "trusted_documents")
    lines = distinct_lines(docs.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("good"), "left").select("text", F.col("good").isNotNull().alias("good")))
    classes = F.when(F.col("good"), F.array(F.lit(0.0), F.lit(1.0))).otherwise(F.array(F.lit(0.0)))
    # The estimator reads its input twice; sums give it the same frequencies as all lines.
    counted = materialize(with_ngrams(lines).select("features", F.explode(classes).alias("label")).groupBy("label").agg(
        Summarizer.sum(F.col("features")).alias("features")), "ngram_counts")
    if counted.count() < 2:
        return None
    model = NaiveBayes(smoothing=SMOOTHING).fit(counted)
    own = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("good"), "left_semi").select(
        split_words(F.col("text")).alias("words"))
    # A filter on the words would be pushed below the join and split every document.
    usual = likelihood_score(own, (model, 0.0)).agg(F.avg(F.when(F.size("words") >= NGRAM, F.col("score")))).first()[0]
    return None if usual is None else (model, usual)


def likelihood_score(scored: DataFrame, fitted: tuple[NaiveBayesModel, float] | None) -> DataFrame:
    """Adds ``score``: the mean log ratio of a document's n-grams, less that of trusted documents.

    It is 0 without n-grams or without a model.
    """
    if fitted is None:
        return scored.withColumn("score", F.lit(0.0))
    model, usual = fitted
    corpus, trusted = model.pi.toArray()
    raw = vector_to_array("rawPrediction")
    return model.transform(with_ngrams(scored)).withColumn("score", F.when(
        F.col("n_grams") > 0, (raw[1] - raw[0] - F.lit(float(trusted - corpus))) / F.col("n_grams") - F.lit(usual)).otherwise(
        0.0)).drop("features", "n_grams", "grams", "rawPrediction", "probability", "prediction")


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The text measures, ``score`` and ``kept`` for each row of ``docs`` (doc_id, text, ...).

    All columns of ``docs`` come back unchanged in the struct ``doc``. A
    document is kept if it passes the base rules and scores at least
    ``LEAST_SCORE``. Each row is judged by itself, so repeated ids don't matter.
    """
    model = fit_multinomials(docs, trusted)
    whole = docs.select(F.struct("*").alias("doc"), F.col("text"))
    scored = likelihood_score(text_measures(whole), model).drop("text", "words")
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good and harmless."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, trusted_documents(spark, data_dir)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
