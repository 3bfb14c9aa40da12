"""Repeated lines, near-duplicates and repeated passages against brute force."""

import itertools
import random

import numpy as np
import pytest

from retail_audit.llm import line_dedup, near_dedup, passages
from retail_audit.llm.components import component_roots


def without_later_runs(texts, min_chars):
    seen, dead, split = set(), set(), [None if t is None else t.split("\n") for t in texts]
    for d, lines in enumerate(split):
        for i in range(len(lines or [])):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(map(len, run)) >= min_chars or any(c.isalnum() for line in run for c in line):
                    if run in seen:
                        dead.update((d, k) for k in range(i, j))
                    seen.add(run)
    return [None if s is None else "\n".join(x for k, x in enumerate(s) if (d, k) not in dead) for d, s in enumerate(split)]


def test_repeated_runs_of_lines(documents):
    rng = random.Random(5)
    lines = ["", "a", "{", "bb", "--", "cccc", "d" * 8, "-" * 8, "e" * 12, "=" * 12, "f" * 30, "*" * 30]
    blocks = [[rng.choice(lines) for _ in range(rng.randint(1, 9))] for _ in range(12)]
    texts = ["\n".join(x for b in rng.sample(blocks, rng.randint(1, 3)) for x in b) for _ in range(40)] + [None, ""]
    docs = documents(texts)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_removed"]
    assert [r.text for r in found.orderBy("doc_id").collect()] == without_later_runs(texts, line_dedup.MIN_CHARS)


def test_short_lines_with_words_are_removed_and_structure_stays(documents):
    first = "one\n{\nRead more\n}\n\n* * *\ntwo\nÖl"
    found = line_dedup.remove_repeated_lines(documents([first, "}\n\nnew\n* * *", "Read more\nlast\nÖl\n-"])).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in found] == [(first, 0), ("}\n\nnew\n* * *", 0), ("last\n-", 2)]


def test_line_stage_drops_only_emptied_documents(documents):
    line = "a line that is long enough to count"
    kept = line_dedup.keep_first_lines(documents([line, line, "", None, f"own\n{line}"])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(0, line), (2, ""), (3, None), (4, "own")]
    assert line_dedup.keep_first_lines(documents([])).count() == 0


@pytest.mark.parametrize("max_bucket", [2048, 70])
def test_close_fingerprints_connect_as_all_pairs_do(spark, max_bucket):
    rng = np.random.default_rng(1)
    prints = set()
    for base in rng.integers(0, 1 << 63, 8, dtype=np.uint64):
        for _ in range(150):
            flips = rng.integers(0, 64, rng.integers(0, 5))
            prints.add(int(base) ^ int(np.bitwise_xor.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0))))
    all_prints = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(all_prints[:, None] ^ all_prints[None, :]) <= 3
    label = np.arange(len(all_prints))
    for _ in range(len(label)):
        label = np.where(near, label, len(label)).min(1)
    signed = all_prints.view(np.int64).tolist()
    links = near_dedup.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bucket=max_bucket)
    roots = {r["node"]: r["root"] for r in component_roots(links, spark).collect()}
    pairs = {(int(a), roots.get(p, p)) for a, p in zip(label, signed, strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({r for _, r in pairs})


def test_near_duplicate_groups(documents):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents([(5, text), (3, text.upper()), (8, text + " more"), (4, None), (2, "  "), (7, "something else entirely")])
    groups = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert {i: g.component_id for i, g in groups.items()} == {5: 3, 3: 3, 8: 3, 4: 2, 2: 2, 7: 7}
    assert groups[4].fingerprint == "0" * 16
    kept = near_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 7]


def test_repeated_passages(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]

    def own(n):
        return rng.sample(words, n)

    shared, short = own(80), own(30)
    texts = [" ".join(own(60) + part + own(60)) for part in (shared, shared, short, short, [])]
    found = passages.repeated_passages(documents([*texts, None, "", "one"])).collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.copy_of) for r in found] == [(1, 60, 80, 0)]
    assert passages.repeated_passages(documents([])).count() == 0


def test_passages_with_partial_copies_between_full_ones(documents):
    fresh = (f"w{i}" for i in itertools.count())

    def own(n):
        return list(itertools.islice(fresh, n))

    texts, expected = [], []
    for i in range(40):
        shared = own(50)
        for part in (shared, shared[:45] if i % 2 else shared[5:], shared):
            texts.append(" ".join(own(20) + part + own(20)))
        expected.append((3 * i + 2, 20, 50, 3 * i))
    found = passages.repeated_passages(documents(texts)).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.copy_of) for r in found) == expected


def plain_passages(texts, min_words):
    """(doc, first word, words) of all stretches of words that lie in runs which stand before."""
    seen, found = set(), []
    for d, text in enumerate(texts):
        words = (text or "").split()
        covered = set()
        for i in range(len(words) - min_words + 1):
            run = tuple(words[i : i + min_words])
            if run in seen:
                covered.update(range(i, i + min_words))
            seen.add(run)
        starts = sorted(k for k in covered if k - 1 not in covered)
        found += [(d, a, next(n for n in itertools.count(1) if a + n not in covered)) for a in starts]
    return found


@pytest.mark.parametrize("min_words", [50, 20])
def test_passages_of_overlapping_partial_copies(documents, min_words):
    rng = random.Random(8)
    pool = [[f"w{rng.randrange(4000)}" for _ in range(300)] for _ in range(6)]
    texts = [None, "", "la " * 200, " ".join(pool[0][:45] + ["x"] * 3)]
    # 80 words of which one text holds the first 45 and another the last 45.
    texts += [" ".join(pool[1][:45]), " ".join(pool[1][35:80]), " ".join(pool[1][:80])]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            own, a = rng.choice(pool), rng.randrange(260)
            parts += own[a : a + rng.randint(5, 90)] + [f"own{rng.random()}" for _ in range(rng.choice([0, 0, 3, 30]))]
        texts.append(" ".join(parts))
    texts += texts[:20]
    found = passages.repeated_passages(documents(texts), min_words).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words) for r in found) == plain_passages(texts, min_words)


def test_copies_are_found_alike_however_the_table_is_dealt_out(spark, documents, tmp_path):
    """More cores deal the same files out in other partitions, also between two steps of one query."""
    line = "this sentence stands in every one of the documents"
    docs = documents([f"own line {i}\n{line}" for i in range(60)])
    docs.repartition(12).write.parquet(str(tmp_path / "many"))
    docs = spark.read.parquet(str(tmp_path / "many"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        cleaned = line_dedup.remove_repeated_lines(docs)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        assert sum(line in r.text for r in cleaned.collect()) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
