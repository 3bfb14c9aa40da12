"""Shards, target resampling and periodic runs against brute force."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from retail_audit.llm import periodic_runs, resampling, sharding

ODD_TEXTS = [None, "", "  \t ", "é 中文 ÀB-cd\x00e", "x" * 40_000, "same text", "same text", "same text"]


def test_shards_are_contiguous_and_even(documents):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["é" * rng.randint(0, 900) for _ in range(400)]
    docs = documents(texts).repartition(7)
    rows = sharding.shard_documents(docs, 12).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = {i: len((t or "").encode()) + 16 for i, t in enumerate(texts)}
    assert all(r["size"] == sizes[r.doc_id] and r.text == texts[r.doc_id] for r in rows)
    shards = {k: [r for r in rows if r.shard == k] for k in range(12)}
    assert sum(map(len, shards.values())) == len(texts)
    mean = sum(sizes.values()) / 12
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - mean) <= max(sizes.values())


def test_shard_sizes_differ_by_a_document_at_most(documents):
    rows = sharding.shard_documents(documents(["word " * (i % 9) for i in range(900)]), 10).collect()
    totals = Counter()
    for r in rows:
        totals[r.shard] += r["size"]
    assert len(totals) == 10 and max(totals.values()) - min(totals.values()) <= 2 * (40 + 16)


def test_shards_keep_clashing_columns_and_empty_tables(spark, documents, tmp_path):
    docs = documents(["a b", None]).selectExpr("doc_id", "text", "rank AS part", "fp AS start", "row_key AS before", "7 AS shard")
    sharded = sharding.shard_documents(docs, 3)
    assert sharded.columns == ["doc_id", "text", "part", "start", "before", "size", "shard", "slot"]
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 2
    assert sharding.shard_documents(documents([])).count() == 0


def plain_ngrams(text, min_n, max_n):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(min_n, max_n + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("sizes", [(1, 1), (1, 3), (2, 2), (4, 5)])
def test_ngram_crcs_follow_from_running_ones(sizes):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices("aZ9é中 ,.\n", k=rng.randint(1, 300))) for _ in range(200)]
    for text in texts:
        n, crcs = resampling.ngram_crcs(None if text is None else text.encode(), *sizes)
        words, ngrams = plain_ngrams(text, *sizes)
        assert n == words and crcs.tolist() == [crc32(g) for g in ngrams]


@pytest.mark.parametrize("max_n", [1, 2])
def test_resampling_equals_plain_scores(spark, documents, max_n):
    rng = random.Random(3)
    vocabulary = [f"Wort{i}" for i in range(300)]
    texts = ODD_TEXTS + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(300)]
    target = [" ".join(rng.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None]
    buckets = 100

    def counts(all_texts):
        return Counter(crc32(g) % buckets for t in all_texts for g in plain_ngrams(t, 1, max_n)[1])

    s, t = counts(texts), counts(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    expected, eligible = {}, []
    for i, text in enumerate(texts):
        n, ngrams = plain_ngrams(text, 1, max_n)
        weight = sum(gain[crc32(g) % buckets] for g in ngrams) // max(len(ngrams), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(ngrams), weight, score, None]
        if n >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: len(eligible) // 10], 1):
        expected[i][3] = rank
    rows = resampling.resample(documents(texts), documents(target), max_n=max_n, n_buckets=buckets).collect()
    assert {r.doc_id: list(r)[1:] for r in rows} == expected


def test_resampling_of_repeated_ids_and_empty_tables(documents):
    text = " ".join(f"w{i}" for i in range(25))
    rows = resampling.resample(documents([(1, text)] * 20 + [(None, text)]), documents([]), percent=50).collect()
    assert len(rows) == 21 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 11))
    assert resampling.resample(documents([]), documents([])).count() == 0


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repetitive_text(rng):
    words, kinds = [], rng.choice([1, 2, 3, 8, 40])
    for _ in range(rng.randint(0, 6)):
        words += [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 20))] * rng.choice([1, 2, 4, 9, 30])
        words += [f"w{rng.randrange(kinds + 20)}" for _ in range(rng.randint(0, 8))]
    return rng.choice([" ", "\n", "\x0b "]).join(words)


def test_periodic_runs(documents):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["no " * 23, "no " * 24, "a b c d e f g h " * 3, "é é " * 30] + [repetitive_text(rng) for _ in range(300)]
    found = periodic_runs.find_periodic_runs(documents(texts))
    digests = {r.doc_id: r for r in periodic_runs.summarise_runs(found).collect()}
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].collapsed == collapsed
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        milli = best[1] and 1000 * best[1] // best[2]
        assert tuple(digests[i])[1:] == (len(runs), *best, milli, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed)))


def test_long_monotonous_texts(documents):
    rows = periodic_runs.find_periodic_runs(documents(["la " * 50_000, "la " * 5_000 + "x"])).collect()
    assert [[tuple(run) for run in r.runs] for r in rows] == [[(0, 50_000, 1)], [(0, 5_000, 1)]]
    assert periodic_runs.find_periodic_runs(documents([])).count() == 0
