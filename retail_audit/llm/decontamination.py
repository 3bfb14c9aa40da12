"""Benchmark decontamination: test items that training texts repeat.

Test items form a small BM25 inverted index, and every passage of every
training text queries it.  Scores are shares of what an item scores against
itself, so that one threshold fits short and long items.  As in block-max
WAND, upper bounds skip most of the work: items lie in blocks of like length,
and a passage scores a block's items only if the block's largest weights for
its terms reach the threshold together.  All items above the threshold are
then compared word by word: both the question and the answer have to be in the
text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_audit.session import materialize

# A passage is two steps of words long; items are indexed in parts of at most one step, so that some passage holds each part whole.
STEP_WORDS = 64
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
# An index holds items of about so many characters; larger benchmarks are searched one index after the other.
INDEX_CHARS = 1_000_000
_LEAK_COLUMNS = (("item_id", "long"), ("score", "double"), ("question_overlap", "double"), ("answer_overlap", "double"))
_K1, _B = 1.2, 0.75
_BLOCK_ITEMS = 64
# Lower-case ASCII letters; ASCII punctuation and controls become blanks.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def folded_words(text: str | None) -> list[bytes]:
    """The text's words without punctuation, ASCII letters in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's words before and in its last line, or its last sentence if it has one line."""
    body = text.strip()
    cut = body.rfind("\n") + 1 or body.rstrip(".!? ").rfind(". ") + 1
    question, answer = folded_words(body[:cut]), folded_words(body[cut:])
    return (question, answer) if question and answer else (question + answer, [])


def shingles(words: list[bytes]) -> set[bytes]:
    """All runs of five words; a shorter text is one run."""
    n = min(SHINGLE_WORDS, len(words))
    return {b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


class ItemIndex:
    """Inverted index of test items with upper bounds per term and per block of items."""

    def __init__(self, items: list[tuple[int, str]], min_score: float = MIN_SCORE):
        self.min_score = min_score
        self.items = [(item_id, *question_and_answer(text)) for item_id, text in items]
        parts = [(i, words[a : a + STEP_WORDS]) for i, (_, q, r) in enumerate(self.items) for words in [q + r] for a in range(0, len(words), STEP_WORDS)]
        parts.sort(key=lambda part: len(part[1]))  # like lengths have like weights, which keeps the bounds tight
        self.item_of = np.array([i for i, _ in parts], np.int64)
        mean = sum(len(p) for _, p in parts) / max(1, len(parts))
        in_parts = Counter(word for _, words in parts for word in set(words))
        self.terms = {word: t for t, word in enumerate(in_parts)}
        rarity = {word: np.log(1 + (len(parts) - n + 0.5) / (n + 0.5)) for word, n in in_parts.items()}
        # For each term and block a row of weights, one per item of the block; row 0 is that of terms the block lacks.
        self.row = np.zeros((len(self.terms), -(-len(parts) // _BLOCK_ITEMS)), np.int32)
        rows = [np.zeros(_BLOCK_ITEMS, np.float32)]
        for part, (_, words) in enumerate(parts):
            block, place = divmod(part, _BLOCK_ITEMS)
            weights = {w: rarity[w] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(words) / mean)) for w, n in Counter(words).items()}
            of_itself = sum(weights.values())
            for word, weight in weights.items():
                at = self.terms[word], block
                if not self.row[at]:
                    self.row[at] = len(rows)
                    rows.append(np.zeros(_BLOCK_ITEMS, np.float32))
                rows[self.row[at]][place] = weight / of_itself
        self.weights = np.array(rows)
        self.block_most = self.weights.max(1)[self.row]

    def search(self, terms: np.ndarray) -> list[tuple[int, int, float]]:
        """(passage, item's place, score) for all passages of a text and items that reach the threshold.

        terms has each word's term, or -1.  Passage p starts at step p.
        """
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return []
        steps = at // STEP_WORDS
        keys = np.concatenate((steps, steps[steps > 0] - 1)) * len(self.terms) + np.concatenate((terms[at], terms[at][steps > 0]))
        keys.sort()
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]  # each passage's distinct terms
        passages, own = keys // len(self.terms), keys % len(self.terms)
        starts = np.flatnonzero(np.concatenate(([True], passages[1:] != passages[:-1])))
        ends = np.append(starts[1:], len(own))
        found = []
        for p, block in np.argwhere(np.add.reduceat(self.block_most[own], starts, 0) >= self.min_score - 1e-4).tolist():
            scores = self.weights[self.row[own[starts[p] : ends[p]], block]].sum(0)
            for place in np.flatnonzero(scores >= self.min_score - 1e-4).tolist():
                found.append((int(passages[starts[p]]), int(self.item_of[block * _BLOCK_ITEMS + place]), float(scores[place])))
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """(item_id, score, question_overlap, answer_overlap) of every item that the text holds."""
        words = folded_words(text)
        if not words or not self.terms:
            return []
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        best: dict[int, tuple[int, float, float, float]] = {}
        for passage, item, score in self.search(terms):
            item_id, question, answer = self.items[item]
            start, around = passage * STEP_WORDS, len(question) + len(answer)
            near = shingles(words[max(0, start - around) : start + 2 * STEP_WORDS + around])
            if min(len(question), len(answer)) < SHINGLE_WORDS:  # too short to be told apart alone
                question, answer = question + answer, []
            overlaps = [len(s & near) / len(s) if s else 1.0 for s in (shingles(question), shingles(answer))]
            if min(overlaps) >= MIN_OVERLAP and score > best.get(item, (0, 0.0))[1]:
                best[item] = (item_id, score, *overlaps)
        return list(best.values())


def item_indexes(benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> Iterator[ItemIndex]:
    """Indexes over all items with a text, each of a bounded share of them and built when it is asked for."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.filter(F.col("text").rlike(r"\w")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // index_chars)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    for b in range(blocks):
        yield ItemIndex([tuple(r) for r in items.filter(block == b).collect()])


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """array<struct(item_id, score, question_overlap, answer_overlap)> of the index's items that a text holds."""

    @F.pandas_udf("array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(names, leak, strict=True)) for leak in index.leaks(t)] for t in texts], dtype=object)

    return find(text.cast("string"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, score, question_overlap, answer_overlap.

    Null and empty texts hold nothing; items without a word are in no text.
    """
    found: list[DataFrame] = []
    for index in item_indexes(benchmark, index_chars):
        if found:  # written, so that the driver can let its index go
            found[-1] = materialize(found[-1], docs.sparkSession, "leaks")
        found.append(docs.select("doc_id", F.inline(leaked_items(F.col("text"), index))))
    empty = docs.limit(0).select("doc_id", *[F.lit(0).cast(t).alias(c) for c, t in _LEAK_COLUMNS])
    return reduce(DataFrame.union, found, empty) if len(found) != 1 else found[0]


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without documents that hold a benchmark item."""
    for i, index in enumerate(item_indexes(benchmark)):
        if i:  # one index at a time in a task's memory
            docs = materialize(docs, docs.sparkSession, "decontaminated")
        docs = docs.filter(F.size(leaked_items(F.col("text"), index)) == 0)
    return docs
