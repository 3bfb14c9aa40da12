"""Packing documents into training sequences of a fixed token capacity.

Documents longer than a sequence are cut; every piece then has a length of
1..capacity, so however large the corpus is, the packing problem is a table of
at most `capacity` lengths with counts.  That table is solved on the driver in
bulk steps (exact dominance reduction, then best fit), and the plan, a few
segments per length, is applied to the pieces by their rank among pieces of
the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.llm.encoding import shared_encoder
from retail_audit.session import materialize

CAPACITY = 1024
END_ID = 2


class Group(NamedTuple):
    """`count` sequences that each hold `copies` pieces of each length in `parts`."""

    parts: tuple[tuple[int, int], ...]
    count: int


class Segment(NamedTuple):
    """Pieces first..last (by rank) of one length lie from sequence `sequence` on, `copies` in each, from `offset`."""

    length: int
    first: int
    last: int
    sequence: int
    copies: int
    offset: int


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> tuple[list[Group], dict[int, int]]:
    """The Martello-Toth reduction: sequences that some best packing holds, and the pieces left over.

    For a length w with room r = capacity - w beside it, one set dominates all
    others that hold w when w fits nowhere with another piece, when the
    largest piece that fits fills r exactly, or when no two further pieces fit
    together (then the largest that fits is best).  Such sets are fixed for as
    many pieces as there are; this can enable others, so it repeats until
    nothing changes.
    """
    left = Counter({w: n for w, n in counts.items() if n})
    fixed: list[Group] = []
    changed = True
    while changed:
        changed = False
        for w in sorted(left, reverse=True):
            while left[w]:
                left[w] -= 1  # the piece itself is no partner
                lengths = sorted(k for k, n in left.items() if n)
                left[w] += 1
                room = capacity - w
                at = bisect_left(lengths, room + 1)
                if not at:
                    group = Group(((w, 1),), left[w])
                else:
                    partner, least = lengths[at - 1], lengths[0]
                    second = least if left[least] - (least == w) > 1 else lengths[1] if len(lengths) > 1 else capacity
                    if partner != room and least + second <= room:
                        break
                    if partner == w:
                        group = Group(((w, 2),), left[w] // 2)
                    else:
                        group = Group(((w, 1), (partner, 1)), min(left[w], left[partner]))
                fixed.append(group)
                for length, copies in group.parts:
                    left[length] -= copies * group.count
                changed = True
    return fixed, {w: n for w, n in left.items() if n}


def best_fit(counts: dict[int, int], capacity: int) -> list[Group]:
    """Best-fit decreasing over lengths with counts: each piece goes where it leaves the least room."""
    by_room: dict[int, list[Group]] = defaultdict(list)
    rooms: list[int] = []
    done: list[Group] = []

    def put(parts: tuple, room: int, count: int) -> None:
        if not room:
            done.append(Group(parts, count))
        elif count:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(Group(parts, count))

    for w in sorted(counts, reverse=True):
        n = counts[w]
        while n:
            at = bisect_left(rooms, w)
            if at < len(rooms):
                room = rooms[at]
                parts, count = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room, parts, count = capacity, (), -(-n // (capacity // w))
            copies = room // w
            full = min(count, n // copies)
            if full:
                put((*parts, (w, copies)), room - copies * w, full)
            n -= full * copies
            if count > full:
                if n:
                    put((*parts, (w, n)), room - n * w, 1)
                put(parts, room, count - full - bool(n))
                n = 0
    return done + [group for groups in by_room.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Segment]:
    """Where the pieces of each length go, given how many there are of each."""
    fixed, left = fix_dominating_sets(counts, capacity)
    ranks: Counter = Counter()
    segments, sequence = [], 0
    for parts, count in fixed + best_fit(left, capacity):
        offset = 0
        for length, copies in parts:
            first = ranks[length]
            ranks[length] += copies * count
            segments.append(Segment(length, first, ranks[length] - 1, sequence, copies, offset))
            offset += length * copies
        sequence += count
    return segments


_PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
)


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document, each numbered among those of its length in the same task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ranks, task = shared_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encoder.encode(text.as_py()).astype("<u4").tobytes() + end)
                total = len(ids) // 4
                start, length = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, task, ranks[length]))
                    ranks[length] += 1
                    start, length, piece = start + length, capacity, piece + 1
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            names = [c.split()[0] for c in _PIECES.split(", ")]
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of at most `capacity` tokens as best fit finds.

    A document is its text's ids and `end_id`; a null text is empty, so every
    row, also a repeated one, has at least one piece.  Only documents longer
    than a sequence are cut, the first piece being the shorter one.  Returns
    doc_id, piece, start, length, ids_crc32, sequence_id and offset per piece.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_into_pieces(docs, tokenizer, capacity, end_id), spark, "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most `capacity` lengths with a few segments each, whatever the corpus holds.
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity) or [Segment(0, 0, 0, 0, 1, 0)],
        "length long, first long, last long, sequence long, copies long, at long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank0"))
    rank = F.col("rank0") + F.col("task_rank")
    place = rank - F.col("first")
    return (
        pieces.join(starts, ["task", "length"])
        .join(F.broadcast(plan), (pieces["length"] == plan["length"]) & rank.between(F.col("first"), F.col("last")))
        .select(
            "doc_id",
            "piece",
            "start",
            pieces["length"],
            "ids_crc32",
            (F.col("sequence") + F.floor(place / F.col("copies"))).cast("long").alias("sequence_id"),
            (F.col("at") + place % F.col("copies") * pieces["length"]).alias("offset"),
        )
    )
