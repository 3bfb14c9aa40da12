"""Draws documents whose n-grams resemble those of a target collection.

Words are lower-cased, cut at separators and joined again by single spaces.
One scan over this text gives the running CRC at each word's end.  The CRC of
any n-gram follows from the two running values around it: appending bytes is a
linear map over GF(2), so shifting the value before the n-gram by its length
and adding it to the value behind it cancels all that came earlier.  The CRCs
deal n-grams into buckets; a document's weight is the mean gain of its buckets,
the log ratio of their share in the target to that in the corpus.  Gumbel noise
on the weights makes the highest scores a draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_audit.operators.ordering import with_global_position
from retail_audit.session import materialize

N_BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Digits, lower-cased letters and all bytes of non-ASCII characters form words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _shift_tables() -> list[np.ndarray]:
    """For each k the four tables, one per byte of a CRC, that append 2 ** k zero bytes."""
    bytes_of = np.arange(256)
    one = [[crc32(b"\0", int(b) << 8 * i) ^ crc32(b"\0") for b in bytes_of] for i in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < 31:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


_SHIFTS = _shift_tables()
_SPACE = np.uint32(crc32(b" "))


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as `lengths` zero bytes behind its text change it, without the part that the zeros have themselves."""
    out = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        out[at] = _apply(_SHIFTS[k], out[at])
    return out


def ngram_crcs(text: bytes | None, min_n: int = 1, max_n: int = 1) -> tuple[int, np.ndarray]:
    """(words, CRCs) of a text: the CRC-32 of every run of `min_n` to `max_n` words, joined by single spaces."""
    words = (text or b"").translate(_WORD_BYTES).split()
    if not words:
        return 0, np.empty(0, np.uint32)
    pieces = (b" " + b"\0 ".join(words)).split(b"\0")  # every word with the space before it
    ends = np.fromiter(accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0), np.uint32, len(pieces) + 1)
    starts = _apply(_SHIFTS[0], ends[:-1]) ^ _SPACE
    to_end = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    to_start = np.concatenate(([0], to_end[:-1])) + 1
    found = []
    for n in range(min_n, min(max_n, len(words)) + 1):
        last = len(words) - n + 1
        found.append(ends[n:] ^ shifted(starts[:last], to_end[n - 1 :] - to_start[:last]))
    return len(words), np.concatenate(found) if found else np.empty(0, np.uint32)


def _bucketed(docs: DataFrame, id_column: str, n_buckets: int, min_n: int, max_n: int) -> DataFrame:
    """(doc_id, n_words, n_features, buckets): the buckets of a document's n-grams as packed unsigned integers."""
    width = _width(n_buckets)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_crcs(t.as_py(), min_n, max_n) for t in batch.column(1)]
            columns = {
                "doc_id": batch.column(0),
                "n_words": pa.array([n for n, _ in found], pa.int64()),
                "n_features": pa.array([len(c) for _, c in found], pa.int64()),
                "buckets": pa.array([(c % n_buckets).astype(width).tobytes() for _, c in found], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    named = docs.select(F.col(id_column).alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    id_type = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(scan, f"doc_id {id_type}, n_words long, n_features long, buckets binary")


def _width(n_buckets: int) -> str:
    return "<u2" if n_buckets <= 1 << 16 else "<u4"


def bucket_counts(bucketed: DataFrame, n_buckets: int) -> np.ndarray:
    """How many n-grams each bucket holds; every task sums up its own first."""
    width = _width(n_buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), width), minlength=n_buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at, "n": total[at]})

    counted = bucketed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(n_buckets, np.int64)
    for bucket, n in counted.collect():  # at most n_buckets rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    n, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (((t + 1) * (in_corpus + n)) / ((s + 1) * (in_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    min_n: int = 1,
    max_n: int = 1,
    n_buckets: int = N_BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Every document's id, n_features, weight, score and rank in the draw, null if it is not drawn.

    Of the documents with at least `min_words` words, `percent` in a hundred
    are drawn: the highest scores, ties to smaller ids.  Null, empty and
    word-less texts have no features and weight 0.  A null id counts as the
    empty text for the noise and comes last in ties; rows with the same id and
    score are drawn in any order.  Texts equal in all words have equal weights.
    """
    spark = docs.sparkSession
    scanned = materialize(_bucketed(docs, id_column, n_buckets, min_n, max_n), spark, "ngram-buckets")
    wanted = bucket_counts(_bucketed(target.select("text", F.lit(None).cast("long").alias("id")), "id", n_buckets, min_n, max_n), n_buckets)
    gains, width = bucket_gains(bucket_counts(scanned, n_buckets), wanted), _width(n_buckets)

    @F.pandas_udf("long")
    def mean_gain(buckets: pd.Series) -> pd.Series:
        found = (gains[np.frombuffer(b, width)] for b in buckets)
        return pd.Series([int(g.sum()) // max(len(g), 1) for g in found], dtype="int64")

    weighted = scanned.select("doc_id", "n_words", "n_features", mean_gain("buckets").alias("weight"))
    scored = weighted.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("eligible", F.col("n_words") >= min_words)
    scored = materialize(scored.drop("n_words"), spark, "scored-documents")
    n_drawn = scored.filter("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = with_global_position(scored, order, "place")
    rank = F.when(F.col("eligible") & (F.col("place") <= n_drawn), F.col("place"))
    return placed.select(F.col("doc_id").alias(id_column), "n_features", "weight", "score", rank.cast("long").alias("rank"))
