"""Packs tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. The
lengths are packed, not the documents: from the histogram of piece lengths,
the longest first, each count goes to the pattern that is filled least and
still has room. Patterns with counts describe all sequences, however many
there are. Documents find their place by their rank among pieces of equal
length.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

SEQUENCE = 2048
#: Ends every document.
END_ID = 1
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: In a text it is one token, numbered after those of the vocabulary.
TEXT_END = "<|endoftext|>"
#: The pattern above can't be matched against much longer runs of white space.
LONG_GAP = re.compile(r"\s{50000,}")


def load_encoder(rank_file: str) -> Callable[[str], np.ndarray]:
    """Encodes a text by the byte-level BPE of a rank file."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks,
                                special_tokens={TEXT_END: max(ranks.values()) + 1})

    def encode(text: str) -> np.ndarray:
        parts, done = [], 0
        for gap in LONG_GAP.finditer(text) if len(text) >= 50_000 else ():
            # As the pattern has it, a gap is one piece, but its last character belongs to what follows.
            end = gap.end() - (gap.end() < len(text))
            parts += [encoder.encode_to_numpy(text[done:gap.start()], allowed_special="all"),
                      encoder._encode_single_piece(text[gap.start():end])]
            done = end
        return np.concatenate([*parts, encoder.encode_to_numpy(text[done:], allowed_special="all")]).astype("<u4")

    return encode


def tokenized_pieces(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``sequence`` ids: doc_id, start, length, doc_tokens, ids, part and at.

    ``ids`` are packed as little-endian 32-bit numbers. ``at`` counts pieces of
    equal length within the task ``part``. A null text has the end id alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = load_encoder(rank_file), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows, out = [], {k: [] for k in ("start", "length", "doc_tokens", "ids", "at")}
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), sequence):
                    piece = ids[start:start + sequence]
                    rows.append(row)
                    for k, v in zip(out, (start, len(piece), len(ids), piece.tobytes(), seen[len(piece)])):
                        out[k].append(v)
                    seen[len(piece)] += 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "start": pa.array(out["start"], pa.int64()), "length": pa.array(out["length"], pa.int64()),
                "doc_tokens": pa.array(out["doc_tokens"], pa.int64()), "ids": pa.array(out["ids"], pa.binary()),
                "part": pa.array([part] * len(rows), pa.int64()), "at": pa.array(out["at"], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary, part long, at long")


def plan_patterns(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Places all pieces, given the number of pieces per length.

    Returns (length, first rank, last rank + 1, first sequence, offset): the
    pieces of that length with these ranks go to successive sequences at the
    same offset. There are a few such entries per length, however many pieces.
    """
    filled: dict[int, list[tuple[int, int]]] = defaultdict(list)  # fill -> (first sequence, count)
    slots, next_sequence = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            fill = min((f for f in filled if f + length <= sequence), default=0)
            if fill:
                first, count = filled[fill].pop()
                if not filled[fill]:
                    del filled[fill]
                if count > left:
                    filled[fill].append((first + left, count - left))
                    count = left
            else:
                first, count = next_sequence, left
                next_sequence += left
            slots.append((length, rank, rank + count, first, fill))
            filled[fill + length].append((first, count))
            rank, left = rank + count, left - count
    return slots


def pack(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its ids, sequence and offset.

    Each row of ``docs`` is a document, repeated ids included. The sequences
    are numbered from 0 and hold no gaps; only their ends may need padding.
    """
    docs = docs.select("doc_id", "text")
    pieces = materialize(tokenized_pieces(docs, rank_file, sequence), "token_pieces", "zstd")
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece_ranks")
    histogram = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_patterns(histogram, sequence), "slot_length long, low long, high long, first long, offset long")
    ranked = pieces.join(starts.select("length", "part", "before"), ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("at"))
    # The plan has a few rows per possible length, whatever the corpus.
    return ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low"))
                       & (F.col("rank") < F.col("high"))).select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs every document; ids are given by their checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
