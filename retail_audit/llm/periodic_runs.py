"""Finds runs in which a text repeats the same words over and over.

A run has a period q: words q apart are equal, at least three times over and
for at least 24 words.  So every word of a run stands in it three times or
more, and a word that is rarer in its segment can't belong to one.  Such words
split the segment, which makes other words rare in the smaller parts; this goes
on until nothing splits any more.  Plain prose falls apart in a few steps, and
only what is left is scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 24
MIN_REPEATS = 3
# Texts are scanned together until they have so many bytes.
_GROUP_BYTES = 1 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def split_by_frequency(ids: np.ndarray, starts: np.ndarray, min_length: int = MIN_LENGTH, repeats: int = MIN_REPEATS) -> list[tuple[int, int]]:
    """(start, end) of the stretches in which every word stands at least `repeats` times; `starts` begin the texts."""
    at = np.arange(len(ids))
    segment = np.cumsum(np.bincount(starts[starts < len(ids)], minlength=len(ids)) > 0) if len(ids) else at
    done = []
    while len(at):
        _, inverse, times = np.unique(segment * (int(ids.max()) + 1) + ids[at], return_inverse=True, return_counts=True)
        stays = times[inverse] >= repeats
        changed = np.zeros(int(segment[-1]) + 1, bool)
        changed[segment[~stays]] = True
        whole = ~changed[segment]
        edges = np.flatnonzero(np.diff(segment[whole], prepend=-1, append=-1))
        done += [(int(at[whole][a]), int(at[whole][b - 1]) + 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        # The rest of the split segments, numbered anew; short stretches go at once.
        left = stays & ~whole
        at, old = at[left], segment[left]
        if len(at):
            segment = np.cumsum((np.diff(at, prepend=-2) > 1) | (np.diff(old, prepend=-1) != 0))
            long = np.bincount(segment)[segment] >= min_length
            at, segment = at[long], segment[long]
    return sorted(s for s in done if s[1] - s[0] >= min_length)


def scan_lags(ids: np.ndarray, min_length: int = MIN_LENGTH, repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a segment, by start, then period.

    At lag q a run shows at least max(min_length - q, (repeats - 1) * q) equal
    pairs in a row.  Pairs half as far apart are looked at first: one of them
    has equal pairs for the other half behind it, and only such places are
    measured in full.
    """
    n = len(ids)
    lags = np.arange(1, n // repeats + 1)
    step = np.maximum(np.maximum(min_length - lags, (repeats - 1) * lags) // 2, 1)
    tried = (n - lags - 1) // step + 1
    lag, step = np.repeat(lags, tried), np.repeat(step, tried)
    at = (np.arange(len(lag)) - np.repeat(np.cumsum(tried) - tried, tried)) * step
    # All `step` pairs from a place on have to be equal; later ones are only sampled.
    ahead = 0
    while len(at) and ahead < step.max():
        here, there = (np.minimum(x, n - 1) for x in (at + ahead, at + ahead + lag))
        holds = (step <= ahead) | ((at + ahead + lag < n) & (ids[here] == ids[there]))
        at, lag, step = at[holds], lag[holds], step[holds]
        ahead += max(1, ahead // 6)
    found: dict[tuple[int, int], int] = {}
    while len(at):
        q = int(lag[0])
        of_lag = np.searchsorted(lag, q, "right")
        places, at, lag = at[:of_lag], at[of_lag:], lag[of_lag:]
        differs = np.concatenate(([-1], np.flatnonzero(ids[:-q] != ids[q:]), [n - q]))
        gaps = np.unique(np.searchsorted(differs, places))
        for start, end in zip((differs[gaps - 1] + 1).tolist(), (differs[gaps] + q).tolist(), strict=True):
            if end - start >= max(min_length, repeats * q) and (start, end) not in found:
                found[start, end] = q
                # Multiples of the period repeat the same run.
                again = (lag % q == 0) & (at >= start) & (at + lag < end)
                at, lag = at[~again], lag[~again]
    return sorted((start, end - start, q) for (start, end), q in found.items())


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of every text, given as words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    starts = np.cumsum([0, *map(len, texts)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for a, b in split_by_frequency(ids, starts[:-1]):
        text = int(np.searchsorted(starts, a, "right")) - 1
        found[text] += [(a - int(starts[text]) + start, length, period) for start, length, period in scan_lags(ids[a:b])]
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces; of every run only the first period stays."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every document's id, its runs (start, length, period: in words) by start and period, and its collapsed text.

    Words are what ASCII white space separates.  A run is as long as its period
    goes on, has no smaller period, and can overlap others.  The collapsed text
    keeps one period of every run.  Null, empty and short texts have no runs;
    a null text collapses to an empty one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(t.as_py() or b"") for t in batch.column(1)], np.int64)
            group = np.cumsum(sizes) // _GROUP_BYTES
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = batch.slice(a, b - a)
                texts = [(t.as_py() or b"").split() for t in part.column(1)]
                runs = text_runs(texts)
                named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
                collapsed = pa.array([without_repeats(w, r) for w, r in zip(texts, runs, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(named, _RUNS), collapsed.cast(pa.string())], ["doc_id", "runs", "collapsed"])

    named = docs.select(F.col(id_column).alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    id_type = named.schema["doc_id"].dataType.simpleString()
    found = named.mapInArrow(scan, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("doc_id", id_column)


def summarise_runs(found: DataFrame) -> DataFrame:
    """The number of runs, the one with most repeats (ties: the first), and digests of all runs and of the collapsed text.

    Digests let two versions of a corpus be compared without its texts.
    Documents without runs have nulls for the run.
    """

    def more_repeats(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        first = F.when(left != right, left > right).when(a["start"] != b["start"], a["start"] < b["start"]).otherwise(a["period"] < b["period"])
        return F.when(first, -1).otherwise(1)

    best = F.get(F.array_sort("runs", more_repeats), F.lit(0))
    thousands = 1000 * best["length"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        *[c for c in found.columns if c not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        ((thousands - thousands % best["period"]) / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
