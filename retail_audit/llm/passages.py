"""Passages that a corpus repeats, found with a sparse suffix array.

Only suffixes at content-selected positions are kept: of every ten
neighbouring word groups the one with the smallest hash starts a suffix, so
copies of a passage select the same places.  The suffixes are sorted by their
next words, and neighbours in that order are compared.  Where they are equal,
the match is extended to both sides: a suffix stands for all passages of the
wanted length that select it, each of these gets the hash of all its words, and
the same sort finds those that an earlier text holds in full.

The sort is a range partitioning on the whole order, which splits even a
passage that a third of all documents hold; groups that lie in several ranges
are put together from the ranges' first and last rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.llm.rows import with_row_key
from retail_audit.session import materialize

MIN_WORDS = 50
# One suffix is kept of so many neighbouring positions.
SELECT_FROM = 10
_GROUP_WORDS = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(w) for w in (text or "").encode("utf-8", "replace").split()], np.uint64)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring or overlapping runs of words."""
    mixed = (first ^ first >> np.uint64(31)) * _ODD + second
    return (mixed ^ mixed >> np.uint64(29)) * _ODD


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of `length` words."""
    runs, known = words, 1
    while 2 * known <= length:
        runs = _joined(runs[:-known], runs[known:])
        known *= 2
    return runs if known == length else _joined(runs[: known - length], runs[length - known :])


def selected_positions(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """For every passage of `min_words` words, the position in it at which a suffix is kept."""
    if len(words) < min_words:
        return np.empty(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(run_hashes(words, _GROUP_WORDS), SELECT_FROM)[: len(words) - min_words + 1]
    return np.arange(len(near)) + near.argmin(1)


def _rows(hashes: list[np.ndarray], docs: np.ndarray, at: list[np.ndarray]) -> pa.RecordBatch:
    doc = np.repeat(docs, [len(x) for x in at])
    return pa.RecordBatch.from_pydict({"hash": np.concatenate(hashes).view(np.int64), "doc": doc, "at": np.concatenate(at).astype(np.int32)})


def _suffixes(docs: DataFrame, key: str, min_words: int) -> DataFrame:
    """(hash, doc, at): the kept suffixes by as many words as any passage that selects them has from there on."""
    depth = min_words - SELECT_FROM + 1

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, places = [], []
            for text in batch.column(1):
                words = word_hashes(text.as_py())
                places.append(np.unique(selected_positions(words, min_words)))
                hashes.append(run_hashes(words, depth)[places[-1]] if len(places[-1]) else words[:0])
            if hashes:
                yield _rows(hashes, batch.column(0).to_numpy(), places)

    return docs.select(key, F.col("text").cast("string")).mapInArrow(select, "hash long, doc long, at int")


_COPY = "hash long, doc long, at int, first_doc long, first_at int, edge int"


def _copies(rows: DataFrame) -> DataFrame:
    """(doc, at, first_doc, first_at): the rows (hash, doc, at) whose hash stands before them, with its first place."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(columns, first, edge):
            arrays = (*columns, *first, np.full(len(columns[0]), edge, np.int32))
            return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], [c.split()[0] for c in _COPY.split(", ")])

        last = group = None  # the row before, and the first row with its hash
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy() for i in range(3)]
            if last is None:
                yield found([c[:1] for c in rows], [c[:1] for c in rows[1:]], 1)
                last = group = [c[:1] for c in rows]
                rows = [c[1:] for c in rows]
            rows = [np.concatenate(x) for x in zip(last, rows, strict=True)]
            same = np.concatenate(([True], rows[0][1:] == rows[0][:-1]))
            start = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
            firsts = [np.where(start > 0, c[start], g) for c, g in zip(rows, group, strict=True)]
            same[0] = False
            yield found([c[same] for c in rows], [c[same] for c in firsts[1:]], 0)
            last, group = [c[-1:] for c in rows], [c[-1:] for c in firsts]
        if last is not None:
            yield found(last, group[1:], 2)

    order = ["hash", "doc", "at"]
    spark = rows.sparkSession
    stored = materialize(rows, spark, "suffixes")
    compared = stored.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _COPY)
    compared = materialize(compared, spark, "suffix-neighbours")
    # At most two rows a range.
    across = compared.filter("edge > 0").groupBy("hash").agg(F.min(F.struct("first_doc", "first_at")).alias("first"))
    joined = compared.filter("edge < 2").join(F.broadcast(across), "hash", "left")
    first = F.coalesce("first", F.struct("first_doc", "first_at"))
    placed = joined.select("doc", "at", first.alias("first")).filter(F.struct("doc", "at") != F.struct("first.first_doc", "first.first_at"))
    return placed.select("doc", "at", "first.*")


def _passages(docs: DataFrame, key: str, copies: DataFrame, min_words: int) -> DataFrame:
    """(hash, doc, at): the passages of `min_words` words around every suffix that has copies, the first ones among them."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, places = [], []
            for text, kept in zip(batch.column(1), batch.column(2), strict=True):
                words = word_hashes(text.as_py())
                places.append(np.flatnonzero(np.isin(selected_positions(words, min_words), kept.values.to_numpy())))
                hashes.append(run_hashes(words, min_words)[places[-1]])
            if hashes:
                yield _rows(hashes, batch.column(0).to_numpy(), places)

    places = copies.select("doc", "at").union(copies.select("first_doc", "first_at").distinct())
    by_doc = places.groupBy("doc").agg(F.collect_set("at").alias("places"))
    texts = docs.select(F.col(key).alias("doc"), F.col("text").cast("string").alias("text"))
    return texts.join(by_doc, "doc").select("doc", "text", "places").mapInArrow(extend, "hash long, doc long, at int")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least `min_words` words that stand in the corpus before: doc_id, first_word, n_words, copy_of.

    Every word of a passage lies in a run of `min_words` words or more that one
    earlier place of the table holds; runs that overlap or touch make one
    passage, wherever they come from.  copy_of is the doc_id of the first text
    with the passage's first `min_words` words, which can be the same document.
    The corpus' first copy has no row of its own.  Null, empty and shorter
    texts repeat nothing.
    """
    if min_words < SELECT_FROM + _GROUP_WORDS:
        raise ValueError(f"passages need at least {SELECT_FROM + _GROUP_WORDS} words")
    keyed, key = with_row_key(docs.select("doc_id", "text"))
    found = _copies(_passages(keyed, key, _copies(_suffixes(keyed, key, min_words)), min_words))
    in_doc = Window.partitionBy("doc").orderBy("at")
    apart = F.coalesce(F.col("at") > F.lag("at").over(in_doc) + min_words, F.lit(True))
    numbered = found.withColumn("passage", F.sum(apart.cast("int")).over(in_doc))
    passages = numbered.groupBy("doc", "passage").agg(F.min(F.struct("at", "first_doc")).alias("start"), F.max("at").alias("last"))
    names = keyed.select(F.col(key).alias("doc"), "doc_id")
    placed = passages.select("doc", F.col("start.first_doc").alias("first"), F.col("start.at").alias("first_word"), "last")
    return (
        placed.join(names, "doc")
        .join(names.toDF("first", "copy_of"), "first")
        .select("doc_id", "first_word", (F.col("last") + min_words - F.col("first_word")).alias("n_words"), "copy_of")
    )
