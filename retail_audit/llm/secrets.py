"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Keys and passwords of no known form still look random in the encoding they are
written in.  Each long token of mixed letters and digits is tested against its
encoding's alphabet: a chi-squared test that all characters are equally
common, a runs test around the alphabet's middle, and the correlation of
neighbours.  Tokens for which randomness is rejected are ordinary text.  The
rejection level follows Benjamini and Hochberg within each length class,
because short tokens give weaker evidence and would otherwise set the level
for all.  Everything is a column expression; no Python runs on executors.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_audit.session import materialize

# kind -> (pattern, group whose length counts, least length)
KNOWN_FORMS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
# Encodings by alphabet, the narrowest first; a token belongs to the first that holds all its characters.
ALPHABETS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[2-7A-Z]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9A-Za-z+/_-]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"),
)
# Share of random tokens among those that are taken for text.
FALSE_DISCOVERY_RATE = 0.01
# p-values are counted in steps of a tenth of a decade, down to 10 ** -30.
_STEPS, _LAST_STEP = 10, 300


def matches(text: Column, pattern: str) -> Column:
    """array<struct(start, end, found)>: all matches from left to right, with places in code points, ends exclusive.

    The texts between matches have to be measured only if there is a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(done: Column, step: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(step["gap"])
        return F.array_append(done, F.struct(start.alias("start"), (start + F.length(step["found"])).alias("end"), step["found"].alias("found")))

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        steps = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("found")))
        return F.when(F.size(hits) > 0, F.aggregate(steps, none, add)).otherwise(none)

    # One-element array: the hits are looked up once and then used by name.
    return F.transform(F.array(found), placed)[0]


def _below(z: Column) -> Column:
    """Share of a standard normal distribution below z."""
    return 1 / (1 + F.exp(-(0.07056 * z * z * z + 1.5976 * z)))


def _chi_squared_p(x: Column, freedom: Column | float) -> Column:
    """Share of a chi-squared distribution above x, by Wilson and Hilferty's cube root."""
    spread = F.lit(2.0) / (9.0 * freedom)
    return 1 - _below((F.pow(x / freedom, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def randomness(token: Column) -> Column:
    """p-value of the test battery: small if the token is not random in its encoding, null if it has no mixed encoding."""
    plain = F.translate(token, "-_", "+/")
    alphabet = reduce(lambda rest, a: F.when(plain.rlike(a[0]), F.lit(a[1])).otherwise(rest), reversed(ALPHABETS), F.lit(None).cast("string"))
    mixed = plain.rlike("[0-9]") & plain.rlike("[A-Za-z]")

    def battery(t: Column) -> Column:
        n, size = F.length(t["text"]).cast("double"), F.length(t["alphabet"]).cast("double")
        chars = F.split(t["text"], "")
        ranks = F.transform(chars, lambda c: F.instr(t["alphabet"], c) - (size + 1) / 2)
        squares = F.aggregate(
            F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(t["text"], c, F.lit(""))), F.lit(2))
        )
        return F.struct(n.alias("n"), size.alias("size"), (size / n * squares - n).alias("chi"), ranks.alias("ranks"))

    def neighbours(ranks: Column, f) -> Column:
        return F.aggregate(
            F.zip_with(F.slice(ranks, 1, F.size(ranks) - 1), F.slice(ranks, 2, F.size(ranks) - 1), f), F.lit(0.0), lambda a, b: a + b
        )

    def p_value(t: Column) -> Column:
        high = F.size(F.filter(t["ranks"], lambda r: r > 0)).cast("double")
        both = 2 * high * (t["n"] - high)
        runs = 1 + neighbours(t["ranks"], lambda a, b: F.when((a > 0) != (b > 0), 1.0).otherwise(0.0))
        spread = F.sqrt(F.greatest(both * (both - t["n"]) / (t["n"] * t["n"] * (t["n"] - 1)), F.lit(0.01)))
        of_runs = (runs - both / t["n"] - 1) / spread
        energy = F.aggregate(t["ranks"], F.lit(0.0), lambda total, r: total + r * r)
        of_order = neighbours(t["ranks"], lambda a, b: a * b) / energy * F.sqrt(t["n"])
        of_shares = _chi_squared_p(F.greatest(t["chi"], F.lit(0.001)), t["size"] - 1)
        together = _chi_squared_p(F.greatest(of_runs * of_runs + of_order * of_order, F.lit(0.001)), 2.0)
        return F.least(F.lit(1.0), 2 * F.least(of_shares, together))  # the smaller of two, counted for both

    start = F.array(F.struct(plain.alias("text"), alphabet.alias("alphabet")))
    return F.when(mixed, F.transform(F.transform(start, battery), p_value)[0])


def _step(p: Column) -> Column:
    return F.least(F.lit(_LAST_STEP), F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * _STEPS)).cast("int")


def rejection_steps(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """For each length class, the first step of p-values at which randomness is rejected.

    tokens has size_class and step, one row per token.  Classes double in
    length and steps are bounded, so the counts are few whatever the corpus.
    """
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in tokens.groupBy("size_class", "step").count().collect():
        counts[r["size_class"]][r["step"]] = r["count"]
    levels = {}
    for size_class, steps in counts.items():
        total, seen, levels[size_class] = sum(steps.values()), 0, _LAST_STEP + 1
        for step in sorted(steps, reverse=True):  # from the smallest p-values on
            seen += steps[step]
            if 10 ** (-step / _STEPS) <= rate * seen / total:
                levels[size_class] = step
    return levels


def _joined(spans: Column) -> Column:
    shown = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(shown, ",")


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 (of the known forms' spans), spans and n_random.

    Spans read kind:start:end, by start and then kind.  A null or empty text
    has none.  Random tokens inside a known form are not listed again.
    """
    kinds = list(KNOWN_FORMS)

    def known(kind: str) -> Column:
        pattern, group, least = KNOWN_FORMS[kind]
        long_enough = F.filter(matches(F.col("text"), pattern), lambda m: F.length(F.regexp_extract(m["found"], pattern, group)) >= least)
        return F.transform(
            long_enough,
            lambda m: F.struct(m["start"], F.lit(kinds.index(kind)).alias("rank"), m["end"], F.lit(kind).alias("kind")),
        )

    def tested(m: Column) -> Column:
        return F.struct(
            m["start"],
            m["end"],
            F.floor(F.log2(F.length(m["found"]).cast("double"))).cast("int").alias("size_class"),
            _step(randomness(m["found"])).alias("step"),
        )

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tokens = F.transform(matches(F.col("text"), TOKEN), tested)
    scanned = materialize(
        texts.select("doc_id", *[known(k).alias(k) for k in kinds], F.filter(tokens, lambda t: t["step"].isNotNull()).alias("tokens")),
        docs.sparkSession,
        "secret-scan",
    )
    levels = rejection_steps(scanned.select(F.inline("tokens")), rate)
    level = F.create_map(*[F.lit(x) for pair in (levels or {0: 0}).items() for x in pair])
    based = scanned.withColumn("base", F.concat(*kinds))
    random = F.filter(
        "tokens",
        lambda t: (t["step"] < level[t["size_class"]])
        & ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
    )
    added = F.transform(random, lambda t: F.struct(t["start"], F.lit(len(kinds)).alias("rank"), t["end"], F.lit(RANDOM).alias("kind")))
    return based.withColumn("added", added).select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_random"),
    )
