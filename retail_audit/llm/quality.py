"""Quality rules run as a short-circuit cascade.

Every rule sees a document only if no earlier rule rejected it.  A sample
measures what each rule costs and how many documents it rejects; the rules
then run in order of rejections per second, so that cheap, telling rules spare
the others most of their work.  A document is kept if no rule rejects it, which
does not depend on the order.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
# About so many documents are timed to order the rules.
SAMPLE_DOCUMENTS = 2000


class Text:
    """A text and the counts that rules look at, each taken when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.bytes = self.text.encode("utf-8", "replace")

    @cached_property
    def words(self) -> list[bytes]:
        return self.bytes.split()  # cuts at ASCII white space only

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - len(self.bytes) + len(self.bytes.translate(None, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.bytes) - len(self.bytes.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.bytes.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of `WINDOW` words that the text holds at least twice."""
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        mixed = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        for step in (1, 2, 4):
            mixed = mixed[:-step] * np.uint64(0x9E3779B97F4A7C15) + (mixed[step:] ^ mixed[step:] >> np.uint64(29))
        order = np.argsort(mixed, kind="stable")
        same = mixed[order[1:]] == mixed[order[:-1]]
        if not same.any():
            return 0
        suspects = np.unique(np.concatenate((order[1:][same], order[:-1][same]))).tolist()
        windows = [b" ".join(self.words[i : i + WINDOW]) for i in suspects]  # equal hashes may still be different words
        times = Counter(windows)
        covered = np.zeros(len(self.words) + 1, np.int64)
        starts = np.array([i for i, w in zip(suspects, windows, strict=True) if times[w] > 1], np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW, -1)
        return int((np.cumsum(covered) > 0).sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


def _shouts(t: Text) -> bool:
    upper = sum(map(str.isupper, t.text))
    return 2 * upper > max(1, sum(map(str.isalpha, t.text)))


def _stutters(t: Text) -> bool:
    return 10 * sum(a == b for a, b in zip(t.words, t.words[1:], strict=False)) > 3 * len(t.words)


RULES = (
    Rule("few_words", lambda t: len(t.words) < MIN_WORDS),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * len(t.words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > 3 * len(t.words)),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 4 * len(t.lines)),
    Rule("exclamation_marks", lambda t: 10 * t.bytes.count(b"!") > 3 * len(t.words)),
    Rule("capitals", _shouts),
    Rule("repeated_neighbours", _stutters),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names by documents rejected per second of work, the best first, measured on about `sample` documents."""
    total = docs.count()
    chosen = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(min(1.0, sample / max(1, total)) * (1 << 20)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, rejected = Counter(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for rule in rules:
                    fresh = Text(text)  # no rule profits from what another has counted
                    began = time.perf_counter()
                    rejected[rule.name] += bool(rule.rejects(fresh))
                    cost[rule.name] += time.perf_counter() - began
        if cost:
            yield pa.RecordBatch.from_pydict({"rule": list(cost), "cost": list(cost.values()), "rejected": [rejected[r] for r in cost]})

    measured = chosen.select(F.col("text").cast("string").alias("text")).mapInArrow(measure, "rule string, cost double, rejected long")
    rates = {r["rule"]: r["rate"] for r in measured.groupBy("rule").agg((F.sum("rejected") / F.sum("cost")).alias("rate")).collect()}
    return sorted((r.name for r in rules), key=lambda name: -(rates.get(name) or 0))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Counts and verdict per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too few words, or too many in repeated windows), kept, and rejected_by, the first rule that
    rejected it.

    A null text has no words, and so is rejected.  The counts are taken for
    every document; only the rules are skipped.
    """
    by_name = {r.name: r for r in rules}
    cascade = [by_name[name] for name in order_rules(docs, rules, sample)]

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, rejected_by string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in map(Text, texts):
            n = len(text.words)
            rejected_by = next((rule.name for rule in cascade if rule.rejects(text)), None)
            failed = n < MIN_WORDS or 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * n
            rows.append((n, text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words, failed, rejected_by))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rejected_by"]
        return pd.DataFrame(rows, columns=names)

    judged = docs.select("doc_id", judge(F.col("text").cast("string")).alias("judged")).select("doc_id", "judged.*")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
