"""SimHash near-duplicate groups found by deletion-variant signatures.

Two 64-bit fingerprints that differ in at most three bits agree, but for at
most one bit, on one of their two halves.  Each distinct fingerprint is
therefore indexed under 64 keys: either half with one of its 32 bits left out.
An equality shuffle on the keys brings all candidates together, and the exact
distance decides.  A bucket that is too large to compare in a task is indexed
again on the bits its key leaves free, cut in two in the same way; after the
third cut only 11 bits are free, so no bucket stays large and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_audit.llm.components import component_roots
from retail_audit.llm.rows import with_row_key
from retail_audit.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints of one bucket that a task compares with each other; the last cut leaves at most 2 ** 11.
MAX_BUCKET = 2048
# Buckets up to this size are compared pair by pair along the sorted rows.
_SMALL = 64
_LEVELS = 3


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer; zero without words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()  # both see ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 15):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:], ends[at : at + (1 << 15)], strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return of(text)


def _cuts(path: int, level: int) -> list[tuple[int, int]]:
    """(sub-path, mask of its fixed bits) for every wildcard key one level below `path`."""
    low, width, mask = 0, 64, 0
    steps = []
    for _ in range(level):  # the choices made so far, last one first
        steps.append(path % 64)
        path //= 64
    for choice in reversed(steps):
        width //= 2
        half, wild = divmod(choice, width)
        mask |= ((1 << width) - 1 ^ 1 << wild) << low + half * width
        low += (1 - half) * width
    own = sum(c * 64**i for i, c in enumerate(steps))
    width //= 2
    return [
        (own * 64 + half * width + wild, mask | ((1 << width) - 1 ^ 1 << wild) << low + half * width)
        for half in (0, 1)
        for wild in range(width)
    ]


def _with_keys(rows: DataFrame, level: int) -> DataFrame:
    """(path, bits, fp): every fingerprint under each wildcard key of the next level."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for path in np.unique(paths):
                own = prints[paths == path]
                for sub, mask in _cuts(int(path), level):
                    bits = own & np.uint64(mask).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), sub)), pa.array(bits), pa.array(own)], ["path", "bits", "fp"])

    return rows.mapInArrow(index, "path long, bits long, fp long")


def _links_of_small(key: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All close pairs inside runs of equal keys."""
    left, right = [], []
    at, step = np.arange(len(key)), 1
    while True:
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        left.append(prints[near])
        right.append(prints[near + step])
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def _links_of_large(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For one bucket: a link from every fingerprint to the first one it can be reached from."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    label = np.arange(len(prints))
    while True:
        new = np.where(near, label, len(prints)).min(1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(prints))
    return prints[label[moved]], prints[moved]


def _compare_buckets(keyed: DataFrame, distance: int, last: bool, max_bucket: int) -> DataFrame:
    """Links (path null) inside each bucket; members of oversized buckets come back with their path."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(path, a, b):
            return pa.RecordBatch.from_arrays(
                [pa.nulls(len(a), pa.int64()) if path is None else pa.array(path), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                ["path", "a", "b"],
            )

        def finished(key, path, prints, sizes, first):
            small = np.repeat(sizes <= _SMALL, sizes)
            yield batch_of(None, *_links_of_small(key[small], prints[small], distance))
            for size, at in zip(sizes[sizes > _SMALL], first[sizes > _SMALL], strict=True):
                own = slice(at, at + size)
                if size > max_bucket and not last:
                    yield batch_of(path[own], prints[own], prints[own])
                else:
                    yield batch_of(None, *_links_of_large(prints[own], distance))

        kept, spilling = None, None
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if kept is not None:
                rows = [np.concatenate(x) for x in zip(kept, rows, strict=True)]
            if not len(rows[0]):
                continue
            path, bits, prints = rows
            change = np.flatnonzero((path[1:] != path[:-1]) | (bits[1:] != bits[:-1])) + 1
            first = np.concatenate(([0], change))
            sizes = np.diff(np.append(first, len(path)))
            if spilling == (path[0], bits[0]):  # more of a bucket whose first rows have been passed on
                yield batch_of(path[: sizes[0]], prints[: sizes[0]], prints[: sizes[0]])
                path, bits, prints = (x[sizes[0] :] for x in rows)
                first, sizes = first[1:] - sizes[0], sizes[1:]
                if not len(sizes):
                    kept = None
                    continue
            spilling = None
            end = first[-1]
            key = np.repeat(np.arange(len(sizes)), sizes)
            yield from finished(key[:end], path[:end], prints.view(np.uint64)[:end], sizes[:-1], first[:-1])
            kept = [x[end:] for x in (path, bits, prints)]
            if sizes[-1] > max_bucket and not last:
                yield batch_of(kept[0], kept[2], kept[2])
                spilling, kept = (path[-1], bits[-1]), None
        if kept is not None and len(kept[0]):
            n = len(kept[0])
            yield from finished(np.zeros(n, int), kept[0], kept[2].view(np.uint64), np.array([n]), np.array([0]))

    dealt = keyed.repartition("path", "bits").sortWithinPartitions("path", "bits")
    return dealt.mapInArrow(compare, "path long, a long, b long")


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints in column fp within `distance` (at most 3) bits.

    Inside large buckets of close fingerprints the links span the group and
    are not all of its pairs.
    """
    if distance > MAX_DISTANCE:
        raise ValueError("halves with one wildcard find at most three differing bits")
    rows, links = prints.select(F.lit(0).cast("long").alias("path"), "fp"), None
    for level in range(_LEVELS):
        compared = _compare_buckets(_with_keys(rows, level), distance, level == _LEVELS - 1, max_bucket)
        found = materialize(compared, prints.sparkSession, "fingerprint-links")
        own = found.filter(F.col("path").isNull()).select("a", "b")
        links = own if links is None else links.union(own)
        rows = found.filter(F.col("path").isNotNull()).select("path", F.col("a").alias("fp"))
        if rows.isEmpty():
            break
    return links.distinct()


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: its id, fingerprint (hex) and component_id, the smallest id it is linked to.

    Documents are linked when their fingerprints differ in at most `distance`
    bits, directly or through others.  Null and word-less texts have
    fingerprint zero and link like any other; null ids are never the smallest.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_column).alias("id"), fingerprint(F.col("text").cast("string"), shingle_words).alias("fp"))
    own = materialize(own, spark, "fingerprints")
    distinct = materialize(own.groupBy("fp").agg(F.min("id").alias("first")), spark, "distinct-fingerprints")
    roots = component_roots(close_fingerprints(distinct, distance), spark)
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(groups, "root").select("fp", "component_id")
    return own.join(members, "fp").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """`docs` without near-duplicates: of each group the first row stays, with all its columns."""
    keyed, key = with_row_key(docs)
    groups = near_duplicate_groups(keyed.select(key, "text"), key, shingle_words, distance)
    first = groups.filter(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(first, key, "left_semi").select(*[keyed[c] for c in docs.columns])
