"""Helpers that spread work over a cluster."""

import pytest

from retail_audit.functions.text import WHITESPACE, WHITESPACE_CLASS, strip_space
from retail_audit.session import run_together, spread


def test_spread_keeps_rows_and_leaves_wide_tables_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    dealt = spread(narrow)
    assert dealt.rdd.getNumPartitions() == max(cores, 1) or cores == 1
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    wide = spark.range(0, 1000, 1, cores)
    assert spread(wide) is wide


def test_run_together_keeps_order_and_raises(spark):
    assert run_together([lambda n=n: spark.range(n).count() for n in (3, 0, 7)]) == [3, 0, 7]
    assert run_together([]) == []

    def fail():
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        run_together([fail, lambda: 1])


def test_trimmed_characters_are_the_white_space_class(spark):
    import regex

    pattern = WHITESPACE_CLASS.replace("{85}", "85")
    assert sorted(WHITESPACE) == [chr(i) for i in range(0x10000) if regex.fullmatch(pattern, chr(i))]
    cells = [(None,), ("",), (WHITESPACE,), (f"　 a b {WHITESPACE}",), ("​x",)]
    got = [r[0] for r in spark.createDataFrame(cells, "c string").select(strip_space("c")).collect()]
    assert got == [None, "", "", "a b", "​x"]
