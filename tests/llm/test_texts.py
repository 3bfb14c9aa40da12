"""Secrets, quality, languages, benchmark leaks and preference pairs on small texts."""

import hashlib
import random
import re
from collections import Counter

from retail_audit.llm import decontamination, languages, preferences, quality, secrets

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LETTERS = secrets.ALPHABETS[3][1][:62]


def known_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_secrets(documents):
    rng = random.Random(3)
    key = "".join(rng.choices(LETTERS, k=40))  # made up here, like all secrets below
    texts = [
        "",
        None,
        'token=ab secret=token : abcdef PASSWORD:"x1y2z3é" 😀 api_key = \'abcdefgh',
        "😀 AKIA" + "A1" * 9 + " " + "0af" * 12 + ' Token = "' + "ab" * 12 + '"',
        f"key é {key} end",
        "averyveryverylongwordwithoutanysecret " + "ab1" * 9,
    ]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i].base_sha256 == hashlib.sha256(known_spans(text or "").encode()).hexdigest()
    assert rows[4].spans == "random:6:46" and rows[5].n_random == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdict(documents):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, None, "", "a b é\x0bc", good + "\n" + good, "x\nx\n \ny\n" * 9, good.upper(), " ".join(f"w{i}%%%" for i in range(50))]
    rows = {r.doc_id: r for r in quality.apply_rules(documents(texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:6] == plain_counts(text or "")
    assert [i for i in rows if rows[i].kept] == [0]


def test_languages(documents):
    rng = random.Random(4)
    syllables = {"xx": ["ba", "ko", "ti"], "yy": ["schn", "öß", "ur"]}

    def text(lang, n=30):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    langs = ["xx", "yy"] * 40
    docs = documents([*map(text, langs), None, "12 3 !", text("xx", 30) + " " + text("yy", 20)], [*langs, "xx", None, None])
    rows = {r.doc_id: r for r in languages.identify_languages(docs).collect()}
    assert all(rows[i].lang_pred == lang for i, lang in enumerate(langs))
    assert rows[80].lang_pred == rows[81].lang_pred == "und" and rows[80].score == 0
    assert rows[82].languages == ["xx", "yy"] and 0.5 < rows[82].score < 0.7
    assert languages.keep_identified(docs).count() == 81
    assert {r.lang_pred for r in languages.identify_languages(documents(["no labels"])).collect()} == {"und"}


def test_copies_of_one_text_do_not_outweigh_a_language(spark):
    rows = [("aba " * 30, "xx")] * 3000 + [(f"koti tiko {'ko' * (i % 40)} ti{'ba' * (i // 40)}", "xx") for i in range(400)]
    frame = spark.createDataFrame([*rows, ("schnur " * 9, "yy")], "text string, lang string")
    whole, once = (languages.learn_languages(f) for f in (frame, frame.distinct()))
    assert whole.languages == ["xx", "yy"] and (whole.log_likelihood == once.log_likelihood).all()


def test_benchmark_leaks(spark, documents):
    rng = random.Random(6)
    words = [f"term{i}" for i in range(3000)]

    def text(n):
        return " ".join(rng.sample(words, n))

    items = [(1, text(20) + ".\nThe answer is " + text(5)), (2, text(150)), (3, "Short one. " + text(12)), (4, None), (5, " ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    long_text, half = items[1][1], items[0][1].split("\n")[0]
    docs = documents([text(300) + " " + items[0][1].upper(), text(90) + " " + long_text, items[2][1], half + " " + text(50), None, text(400)])
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (2, 3)]
    assert sorted(r.doc_id for r in decontamination.drop_leaking_documents(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    # Several small indexes find what one does.
    small = decontamination.find_leaks(docs, benchmark, index_chars=400).collect()
    assert sorted((r.doc_id, r.item_id) for r in small) == [(0, 1), (1, 2), (2, 3)]


def test_preference_pairs(spark):
    """The turns are made up for the test."""
    turns = [
        (1, True, 0, "user", "Hi <|end|>"),
        (1, False, 0, "user", "Hi <|end|>"),
        (1, False, 0, "user", "Hi <|end|>"),
        (1, True, 1, "assistant", "Good"),
        (1, False, 1, "assistant", None),
        (2, True, 0, None, "only chosen"),
        (None, True, 0, "user", "of no pair"),
    ]
    frame = spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")
    one, two = preferences.format_preferences(frame).orderBy("pair_id").collect()
    assert one.prompt == "<|user|>\nHi < |end|><|end|>\n" and one.n_shared == 1
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["Good<|end|>\n"]
    assert one.rejected == "<|assistant|>\n<|end|>\n"
    assert (two.prompt, two.chosen, two.rejected) == ("", "<|user|>\nonly chosen<|end|>\n", "")
