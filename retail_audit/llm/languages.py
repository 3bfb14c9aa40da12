"""Language identification by mixture inference over character n-grams.

A text is taken as a mixture of languages.  Letter trigrams of labelled texts
give each word a likelihood under every language; expectation-maximisation
then finds the document's language shares.  The set of languages is chosen by
penalised likelihood, so that a few foreign words add no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Trigrams are counted in this many hash buckets: the model has one row of them per language, whatever it learns from.
BUCKETS = 1 << 16
# About so many documents of each language are learned from.
SAMPLE_PER_LANGUAGE = 4000
MAX_STEPS = 30
# Words scored at once, and characters of one piece of text.
_WORDS_AT_ONCE = 1 << 18
_CHARS_AT_ONCE = 1 << 20


class LanguageModel(NamedTuple):
    """Log-likelihood of every trigram bucket under each language, as float32 (buckets, languages)."""

    languages: list[str]
    log_likelihood: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def word_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, words): the trigram bucket at each letter of the lower-case text, and where each word starts.

    A word is a run of letters.  Each letter gives the trigram that ends with
    it, the characters before a word being blanks, and the word's end gives
    one more with the last two letters.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    inside = np.zeros(len(codes) + 1, bool)
    inside[:-1] = _letters()[codes]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    used = inside.copy()
    used[1:] |= inside[:-1]  # the blank after a word closes it
    c = np.where(inside, np.append(codes, 0), 0).astype(np.uint64)
    one, two = np.zeros_like(c), np.zeros_like(c)
    one[1:], two[2:] = c[:-1], c[:-2]
    one[starts] = 0
    two[starts] = 0
    two[1:][starts[:-1]] = 0
    mixed = (c * np.uint64(0x9E3779B97F4A7C15)) ^ (one * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (two * np.uint64(0x165667B19E3779F9))
    grams = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64) % BUCKETS
    return grams[used], np.flatnonzero(starts[used])


def _pieces(text: str) -> Iterator[str]:
    """The text in bounded pieces, cut at blanks where there are any."""
    at = 0
    while at < len(text):
        end = at + _CHARS_AT_ONCE
        cut = text.rfind(" ", at, end) + 1 if end < len(text) else end
        yield text[at : cut or end]
        at = cut or end


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A trigram model from (text, lang) rows.

    Each language gives about `sample_per_language` different texts, chosen by
    a hash of the text; smaller languages give all of theirs, and copies count
    once.  Rows without a text or a label are no examples.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    different = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    sizes = {r["lang"]: max(1, r["n"]) for r in rows.groupBy("lang").agg(different).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / sizes[k]))]), F.col("lang"))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {k: np.zeros(BUCKETS, np.int64) for k in languages}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                for piece in _pieces(text):
                    totals[lang] += np.bincount(word_grams(piece)[0], minlength=BUCKETS)
        for lang, n in totals.items():
            found = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": found, "n": n[found]})

    grams = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), 0.1)
    np.add.at(counts, (grams["gram"].to_numpy(int), grams["lang"].map(languages.index).to_numpy(int)), grams["n"].to_numpy(float))
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _mixtures(scores: np.ndarray, docs: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each document, by EM over its words.

    scores: likelihood of each word (column) under each language (row), the
    best being 1; docs: where each document's words start; allowed: languages
    (row) in the set of each document (column).
    """
    sizes = np.diff(np.append(docs, scores.shape[1]))
    shares = allowed / allowed.sum(0)
    for _ in range(MAX_STEPS):
        weighted = scores * np.repeat(shares, sizes, 1)
        weighted /= weighted.sum(0) + 1e-30
        new = np.add.reduceat(weighted, docs, 1) / sizes
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    likelihood = np.log((scores * np.repeat(shares, sizes, 1)).sum(0) + 1e-30)
    return shares, np.add.reduceat(likelihood, docs)


def _chosen_mixtures(scores: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Language shares (languages, documents) under the language set of the best penalised likelihood.

    The sets tried are each document's k largest languages.  No set explains a
    text better than all languages do, so a document is settled as soon as a
    further language's penalty exceeds what is left to gain.
    """
    sizes = np.diff(np.append(docs, scores.shape[1]))
    cost = np.log(sizes + 1)  # of a language and its share
    everything, bound = _mixtures(scores, docs, np.ones((len(scores), len(docs))))
    order = np.argsort(-everything, 0, kind="stable")
    chosen, best = np.zeros_like(everything), np.full(len(docs), -np.inf)
    open_docs = np.arange(len(docs))
    for k in range(1, len(scores) + 1):
        open_docs = open_docs[bound[open_docs] - (k - 0.5) * cost[open_docs] > best[open_docs]]
        if not len(open_docs):
            break
        own = np.repeat(np.isin(np.arange(len(docs)), open_docs), sizes)
        allowed = np.zeros((len(scores), len(open_docs)))
        np.put_along_axis(allowed, order[:k, open_docs], 1.0, 0)
        starts = np.concatenate(([0], np.cumsum(sizes[open_docs])[:-1]))
        shares, likelihood = _mixtures(scores[:, own], starts, allowed)
        penalised = likelihood - (k - 0.5) * cost[open_docs]
        better = penalised > best[open_docs]
        best[open_docs[better]], chosen[:, open_docs[better]] = penalised[better], shares[:, better]
    return chosen


def language_shares(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Share of each language in each text (rows of zeros without letters)."""
    shares = np.zeros((len(texts), len(model.languages)))
    if not model.languages:
        return shares
    waiting: list[tuple[int, np.ndarray]] = []

    def settle() -> None:
        if not waiting:
            return
        words = np.concatenate([w for _, w in waiting]).T
        docs = np.concatenate(([0], np.cumsum([len(w) for _, w in waiting])[:-1]))
        shares[[i for i, _ in waiting]] = _chosen_mixtures(np.exp(words - words.max(0)), docs).T
        waiting.clear()

    held = 0
    for i, text in enumerate(texts):
        words = []
        for piece in _pieces(text):
            grams, starts = word_grams(piece)
            if len(starts):
                words.append(np.add.reduceat(model.log_likelihood[grams], starts, 0))
        if words:
            waiting.append((i, np.concatenate(words)))
            held += len(waiting[-1][1])
            if held > _WORDS_AT_ONCE:
                settle()
                held = 0
    settle()
    return shares


def detected_language(text: Column, model: LanguageModel) -> Column:
    """struct(language, score, languages): the text's main language, its share, and all languages in it.

    Null texts and texts without letters are `und` with score 0.
    """

    @F.pandas_udf("language string, score double, languages array<string>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        names = model.languages
        shares = language_shares([t or "" for t in texts], model)
        rows = []
        for own in shares:
            top = int(own.argmax()) if len(own) and own.max() > 0 else None
            rows.append(
                (UNKNOWN, 0.0, [])
                if top is None
                else (names[top], float(min(1.0, own[top])), [names[k] for k in np.argsort(-own, kind="stable") if own[k] > 0])
            )
        return pd.DataFrame(rows, columns=["language", "score", "languages"])

    return detect(text)


def is_held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document belongs to the fold that nothing is learned from (by the CRC-32 of its id as text)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def identify_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict every document's language with a model of the documents outside the held-out fold.

    Returns doc_id, held_out, lang_pred, score and languages (all languages
    found, by share).  Only texts and labels of the other folds are learned.
    """
    model = learn_languages(docs.filter(~is_held_out(F.col("doc_id"))), sample_per_language)
    found = detected_language(F.col("text").cast("string"), model)
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), "found.languages"
    )


def keep_identified(docs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """`docs` without texts whose language cannot be told: no letters, or a main language of too small a share."""
    model = learn_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    found = detected_language(F.col("text").cast("string"), model)
    return docs.filter((found["language"] != UNKNOWN) & (found["score"] >= min_score))
