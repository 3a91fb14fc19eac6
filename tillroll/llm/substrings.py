"""Removes word passages that an earlier document, or an earlier place in the same one, already has."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import Words, read_words
from tillroll.llm.windows import Unit, cut_spans, repeated_spans

#: Twenty consecutive words; six-word seeds choose the bucket.
WORDS = Unit(read_words, window=20, seed=6, gap=b" ", bucket=5000)


def _later(units: Words, inside: np.ndarray, hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Windows that are equal to an earlier one, found by a stable sort."""
    at = np.flatnonzero(inside)
    order = np.argsort(hashes[at], kind="stable")
    ordered = hashes[at][order]
    later = np.zeros(len(inside), bool)
    later[at[order[1:][ordered[1:] == ordered[:-1]]]] = True
    return later


def remove_repeated_passages(docs: DataFrame, unit: Unit = WORDS) -> DataFrame:
    """``docs`` (doc_id, text) without words in windows that start earlier elsewhere.

    Earlier means a smaller doc_id (null first; equal ids by a hash of the
    text), or a smaller position in the same text. Windows are judged on the
    texts as given. One row per input row: doc_id, n_units (words), n_removed,
    n_spans and kept. Null texts have no words; fully repeated rows count as
    one document and get equal results.
    """
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    return cut_spans(marked, repeated_spans(marked, unit, _later, keep_first=True), unit)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes repeated passages from all documents; the kept text is given by its hash."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
