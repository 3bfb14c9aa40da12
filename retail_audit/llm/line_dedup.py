"""Removal of repeated runs of lines across documents.

Lines get numbers, so that a document is a sequence of line ids.  Prefix
doubling sorts all suffixes of these sequences: a suffix's rank by its first
2 * h lines follows from the pair of ranks, by h lines, at its start and h
lines on.  Suffixes that agree in their first n lines form one interval of
longest common prefixes of the suffix array; two ranks, of prefixes that
overlap, name it for any n.  A repeated run counts if it holds a word, however
short, or at least `min_chars` characters, so the suffixes are sorted only as
deep as the shortest such run at each line.  In each interval the first
occurrence stays and the later ones are deleted.

Only lines that occur twice or more take part; all others end a run.
Everything is DataFrame operations; no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.llm.rows import free_name, with_row_key
from retail_audit.operators.ordering import with_global_position
from retail_audit.session import materialize

# Shorter repeated runs without a word are kept: blank lines, brackets, rules and bullets recur without being copied.
MIN_CHARS = 25
_WORD = r"[\p{L}\p{N}]"
_NO_LINE = -1


def repeated_lines(docs: DataFrame, key: str, min_chars: int) -> DataFrame:
    """(doc, line_no, line_id, chars, run) of lines with copies; run numbers the stretches of such lines in a document.

    A line with a word has at least `min_chars` in chars, so that it is enough for a run.
    """
    spark = docs.sparkSession
    split = docs.select(F.col(key).alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    length = F.length("line")
    chars = F.when(F.col("line").rlike(_WORD), F.greatest(length, F.lit(min_chars))).otherwise(length)
    lines = split.select("doc", "line_no", F.xxhash64("line").alias("h"), F.hash("line").alias("h2"), chars.alias("chars"))
    lines = materialize(lines, spark, "lines")
    copied = lines.groupBy("h", "h2").count().filter("count > 1").select("h", "h2")
    numbered = with_global_position(copied, [F.col("h"), F.col("h2")], "line_id")
    in_doc = Window.partitionBy("doc").orderBy("line_no")
    found = lines.join(numbered, ["h", "h2"]).withColumn("run", F.col("line_no") - F.row_number().over(in_doc))
    return materialize(found.select("doc", "line_no", "line_id", "chars", "run"), spark, "repeated-lines")


def shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """(doc, run, start, n): for every line the shortest stretch of at least `min_chars` from it on, and up to it.

    A longer repeated run is the union of such stretches inside it.
    """
    run = Window.partitionBy("doc", "run")
    to_here = run.orderBy("line_no")
    sized = lines.select(
        "doc",
        "run",
        "line_no",
        F.sum("chars").over(to_here).alias("through"),
        (F.sum("chars").over(to_here) - F.col("chars")).alias("before"),
        F.min("line_no").over(run).alias("first"),
        F.max("line_no").over(run).alias("last"),
        F.sum("chars").over(run).alias("total"),
    )
    next_start = F.min("line_no").over(run.orderBy("before").rangeBetween(min_chars, Window.unboundedFollowing))
    last_end = F.max("line_no").over(run.orderBy("through").rangeBetween(Window.unboundedPreceding, -min_chars))
    ends = sized.select(
        "doc",
        "run",
        "line_no",
        F.coalesce(next_start - 1, F.when(F.col("total") - F.col("before") >= min_chars, F.col("last"))).alias("end"),
        F.coalesce(last_end + 1, F.when(F.col("through") >= min_chars, F.col("first"))).alias("start"),
    )
    forward = ends.select("doc", "run", F.col("line_no").alias("start"), (F.col("end") - F.col("line_no") + 1).alias("n"))
    backward = ends.select("doc", "run", "start", (F.col("line_no") - F.col("start") + 1).alias("n"))
    return forward.union(backward).filter("n is not null").distinct()


def sort_suffixes(lines: DataFrame, depth: int) -> list[DataFrame]:
    """Ranks (doc, run, line_no, rank) of all suffixes by their first 1, 2, 4, ... lines, as far as `depth` needs."""
    ranks = [lines.select("doc", "run", "line_no", F.col("line_id").alias("rank"))]
    while 2 ** len(ranks) <= depth:
        step = 2 ** (len(ranks) - 1)
        ahead = F.lead("rank", step, _NO_LINE).over(Window.partitionBy("doc", "run").orderBy("line_no"))
        pairs = materialize(ranks[-1].withColumn("ahead", ahead), lines.sparkSession, "suffix-pairs")
        order = with_global_position(pairs.select("rank", "ahead").distinct(), [F.col("rank"), F.col("ahead")], "next")
        doubled = pairs.join(order, ["rank", "ahead"]).select("doc", "run", "line_no", F.col("next").alias("rank"))
        ranks.append(materialize(doubled, lines.sparkSession, "suffix-ranks"))
    return ranks


def later_copies(docs: DataFrame, key: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, spans): per document the stretches (first, last) of lines that copy earlier ones, in order."""
    lines = repeated_lines(docs, key, min_chars)
    runs = materialize(shortest_runs(lines, min_chars), docs.sparkSession, "line-runs")
    depth = runs.agg(F.max("n")).first()[0] or 0
    copies = None
    for level, ranks in enumerate(sort_suffixes(lines, depth)):
        step = 2**level
        own = runs.filter(F.col("n").between(step, 2 * step - 1))
        head = ranks.select("doc", F.col("line_no").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select("doc", F.col("line_no").alias("at"), F.col("rank").alias("tail"))
        named = own.withColumn("at", F.col("start") + F.col("n") - step).join(head, ["doc", "start"]).join(tail, ["doc", "at"])
        place = F.struct("doc", "start")
        firsts = named.groupBy("n", "head", "tail").agg(F.min(place).alias("first"))
        found = named.join(firsts, ["n", "head", "tail"]).filter(place > F.col("first")).select("doc", "start", "n")
        copies = found if copies is None else copies.union(found)
    dead = copies.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("line_no")).distinct()
    stretch = F.col("line_no") - F.row_number().over(Window.partitionBy("doc").orderBy("line_no"))
    spans = dead.withColumn("stretch", stretch).groupBy("doc", "stretch").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """The text's lines outside the spans."""

    def kept(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["last"] + 1))
        ends = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    return F.transform(F.array(F.split(text, "\n", -1)), kept)[0]


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, removed: str = "n_removed") -> DataFrame:
    """`docs` with later copies of repeated line runs deleted from text, and their number of lines in `removed`.

    The first occurrence, in table order, of every line stays, and so do
    repeated runs of fewer than `min_chars` characters without a letter or
    digit.  Null texts stay null, and a document all of whose lines are copies
    gets an empty text.
    """
    keyed, key = with_row_key(docs.withColumn("text", F.col("text").cast("string")))
    copies = later_copies(keyed.select(key, "text"), key, min_chars)
    doc, spans = (free_name(keyed.columns, n) for n in ("copied_doc", "copied_spans"))
    joined = keyed.join(copies.toDF(doc, spans), F.col(key) == F.col(doc), "left")
    count = F.aggregate(spans, F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col(spans)))
    return joined.select(
        *[text.alias(c) if c == "text" else keyed[c] for c in docs.columns], F.coalesce(count, F.lit(0)).alias(removed)
    )


def keep_first_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """`docs` without repeated lines, and without documents of which nothing but copies of others was there."""
    removed = free_name(docs.columns, "n_removed")
    cleaned = remove_repeated_lines(docs, min_chars, removed)
    return cleaned.filter((F.col(removed) == 0) | F.col("text").rlike(r"\S")).drop(removed)
