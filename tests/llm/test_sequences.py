"""Packing and token files against the tokenizer itself."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from retail_audit.llm import packing, token_files
from retail_audit.llm.encoding import TextEncoder, tokenizer_path

TEXTS = ["", None, "one two  three\n\nfour \n five", "<|endoftext|> it's", "é" * 3000, "word. " * 900, "\x1c a　b", "one two"]


@pytest.fixture(scope="module")
def plain_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_tokenizer(plain_ids):
    encoder = TextEncoder(tokenizer_path(), max_words=3)
    for text in TEXTS * 2:
        assert encoder.encode(text).tolist() == plain_ids(text)


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(1)
    for _ in range(50):
        capacity = rng.choice([10, 50])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(1, 60)))
        held, placed = defaultdict(list), Counter()
        for s in packing.plan_sequences(counts, capacity):
            for rank in range(s.last - s.first + 1):
                held[s.sequence + rank // s.copies].append((s.offset + rank % s.copies * s.length, s.length))
                placed[s.length] += 1
        assert placed == counts
        for pieces in held.values():
            ends = np.cumsum([n for _, n in sorted(pieces)])
            assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_reduction_keeps_the_optimum():
    fixed, left = packing.fix_dominating_sets({6: 2, 4: 1, 5: 1, 3: 1}, 10)
    assert sum(g.count for g in fixed) + len(packing.best_fit(left, 10)) == 3


def test_packed_pieces(documents, plain_ids):
    rows = packing.pack_documents(documents(TEXTS), tokenizer_path()).collect()
    whole = {i: [*plain_ids(t), packing.END_ID] for i, t in enumerate(TEXTS)}
    assert Counter({i: len(ids) for i, ids in whole.items()}) == sum((Counter({r.doc_id: r.length}) for r in rows), Counter())
    for r in rows:
        assert r.ids_crc32 == crc(whole[r.doc_id][r.start : r.start + r.length])
        assert r.piece == 0 or r.length == packing.CAPACITY
    assert packing.pack_documents(documents([]), tokenizer_path()).count() == 0


def test_token_files_round_trip(documents, plain_ids, tmp_path):
    docs = [(9, "a b"), (None, "no id"), (-5, None), (9, "again"), *((i + 10, t) for i, t in enumerate(TEXTS))]
    manifest = token_files.write_token_files(documents(docs), tokenizer_path(), f"file://{tmp_path}/tokens")
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -5, 9, 9, *range(10, 10 + len(TEXTS))]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    expected = Counter(crc([*plain_ids(t), token_files.END_ID]) for _, t in docs)
    assert Counter(r.ids_crc32 for r in rows) == expected
    shard = token_files.Shard(manifest.first()["path"])
    assert [len(shard.document(i)) for i in range(shard.ends.count)] == [len(ids) for _, ids in shard.documents()]


@pytest.mark.parametrize("values", [[], [0], [7] * 600, [-(2**62), 0, 2**62], sorted(random.Random(2).sample(range(10**9), 2000))])
def test_sorted_numbers(values):
    numbers = token_files.SortedNumbers(token_files.SortedNumbers.encode(np.array(values, np.int64)))
    assert numbers.all().tolist() == values
    assert [numbers[i] for i in range(0, len(values), 97)] == values[::97]
