"""Landed CSV files: dialect detection, parsing against Python's csv module, idempotent loads."""

import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retail_audit.sources import remote
from retail_audit.sources import export_files as X
from retail_audit.sources import ingest as I

# Made-up export files for the test: (path, raw bytes of the whole file).
FILES = [
    (
        "in/a/DEVOLUCAO.csv",
        "﻿ID_DEVOLUCAO;SKU;LOJA;TIPOMOVIMENTACAO\r\n1;000000100;SP001;Devolução\r\n"
        '2;"00;1";" SP002 ";"Tro""ca"\r\n\r\n3;x\r\n4;a;b;c;extra\r\n'.encode("utf-8"),
    ),
    (
        "in/b/CANCELAMENTO.csv",
        "SKU,LOJA,VALOR_CANCELAMENTO\n7,SP001,\"1.234,56\"\n8,SP004,€ 5\n".encode("cp1252"),
    ),
    (
        "in/c/NOVA TABELA.csv",
        "A;B;A\nx;;z\n\n".encode("utf-8"),
    ),
]


def landing(spark):
    rows = []
    for path, content in FILES:
        pieces = content.split(b"\n")
        if pieces[-1] == b"":
            pieces = pieces[:-1]
        rows += [(path, i + 1, bytearray(p)) for i, p in enumerate(pieces)]
    return spark.createDataFrame(rows, X.LINES_SCHEMA)


def python_parse(content: bytes):
    """Brute-force reading of one file with the csv module (our dialect rules)."""
    lines = content.split(b"\n")
    if lines[-1] == b"":
        lines = lines[:-1]
    header = lines[0]
    try:
        text_lines = [x.decode("utf-8") for x in lines]
        enc = "utf-8"
    except UnicodeDecodeError:
        text_lines = [x.decode("cp1252") for x in lines]
        enc = "cp1252"
    delim = ";" if header.count(b";") > header.count(b",") else ","
    text_lines = [t.removeprefix("﻿").removesuffix("\r") for t in text_lines]
    names = next(csv.reader(io.StringIO(text_lines[0]), delimiter=delim))
    out = []
    for no, t in enumerate(text_lines[1:], start=2):
        if t == "":
            continue
        fields = next(csv.reader(io.StringIO(t), delimiter=delim))
        cells = {}
        for i, n in enumerate(names):
            if n in cells:
                continue
            v = fields[i] if i < len(fields) else None
            cells[n] = v if v != "" else None
        out.append((no, cells))
    return delim, enc, out


def test_profile(spark):
    prof = {r.file_path: r for r in X.csv_profile(landing(spark)).collect()}
    for path, content in FILES:
        delim, enc, _ = python_parse(content)
        r = prof[path]
        assert (r.delimiter, r.encoding) == (delim, enc)
        assert r.n_lines == len(content.split(b"\n")) - (1 if content.endswith(b"\n") else 0)
    assert prof["in/a/DEVOLUCAO.csv"].has_bom and not prof["in/b/CANCELAMENTO.csv"].has_bom
    assert prof["in/c/NOVA TABELA.csv"].table_name == "NOVA TABELA"


def test_scan_matches_python_csv(spark):
    got = {}
    for r in X.csv_scan(landing(spark)).collect():
        got[(r.file_path, r.line_no)] = dict(r.cells)
    want = {}
    for path, content in FILES:
        for no, cells in python_parse(content)[2]:
            want[(path, no)] = cells
    assert got == want
    assert got[("in/a/DEVOLUCAO.csv", 3)]["SKU"] == "00;1"
    assert got[("in/a/DEVOLUCAO.csv", 3)]["TIPOMOVIMENTACAO"] == 'Tro"ca'
    assert got[("in/b/CANCELAMENTO.csv", 3)]["VALOR_CANCELAMENTO"] == "€ 5"


def test_load_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="load-")
    base = {
        "cancelamento": spark.createDataFrame(
            [(1, "7", "SP001", None, None, "1.234,56")],
            "row_id bigint, SKU string, LOJA string, IDUSUARIO string, DATA_CANCELAMENTO string, VALOR_CANCELAMENTO string",
        )
    }
    lines = landing(spark)
    first, files = I.ingest_append(spark, lines, base, out)
    counts = {r.table_name: (r.rows_read, r.rows_inserted) for r in first.collect()}
    # Cancellation file header order differs from the table's, so its rows are new content.
    assert counts == {"DEVOLUCAO": (4, 4), "CANCELAMENTO": (2, 2), "NOVA TABELA": (1, 1)}
    again, _ = I.ingest_append(spark, lines, base, out)
    assert {r.table_name: r.rows_inserted for r in again.collect()} == {"DEVOLUCAO": 0, "CANCELAMENTO": 0, "NOVA TABELA": 0}
    stored = spark.read.parquet(os.path.join(out, "cancelamento"))
    assert sorted(r.row_id for r in stored.collect()) == [2, 3]
    assert stored.filter(F.col("LOJA") == "SP004").first().VALOR_CANCELAMENTO == "€ 5"
    assert spark.read.parquet(os.path.join(out, "NOVA TABELA")).columns == ["row_id", "A", "B", "_hash"]


def test_repeated_rows_in_one_batch_load_once(spark):
    out = tempfile.mkdtemp(prefix="load-")
    content = b"SKU;LOJA\n1; SP001\n1;SP001 \n2;SP001\n"
    pieces = content.split(b"\n")[:-1]
    rows = [("x/CANCELAMENTO.csv", i + 1, bytearray(p)) for i, p in enumerate(pieces)]
    rows += [("y/CANCELAMENTO.csv", i + 1, bytearray(p)) for i, p in enumerate(pieces)]
    per_table, per_file = I.ingest_append(spark, spark.createDataFrame(rows, X.LINES_SCHEMA), {}, out)
    assert {r.file_path: r.rows_inserted for r in per_file.collect()} == {"x/CANCELAMENTO.csv": 2, "y/CANCELAMENTO.csv": 0}


def test_rows_of_all_stored_tables_are_looked_up_in_one_join(spark):
    batch = spark.range(4).selectExpr("substr('ab', int(id DIV 3) + 1, 1) AS target", "string(id) AS _hash", "'f' AS file_path", "id AS line_no")
    stored = None
    for table in ("a", "b", "c", "d"):
        part = spark.range(2, 9).selectExpr(f"'{table}' AS target", "string(id) AS _hash")
        stored = part if stored is None else stored.unionByName(part)
    new = I.new_rows(batch, stored)
    assert sorted(r.line_no for r in new.collect()) == [0, 1]
    # One join reduces the stored fingerprints, the other leaves out known rows.
    assert new._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_land_directory_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    for path, content in FILES:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
    landed = sorted((r.file_path, r.line_no, bytes(r.line)) for r in X.land_directory(spark, root).collect())
    expected = sorted((p, n, bytes(b)) for p, n, b in landing(spark).collect())
    assert landed == expected


def test_unnamed_header_field_keeps_later_columns(spark):
    from retail_audit.sources.export_files import csv_scan

    lines = [("X.csv", 1, b"A;;B;"), ("X.csv", 2, b"1;2;3;4")]
    (row,) = csv_scan(spark.createDataFrame(lines, "file_path string, line_no bigint, line binary")).collect()
    assert row.cells == {"A": "1", "B": "3"}


def test_interrupted_writes_do_not_count(spark, tmp_path):
    from retail_audit import fs

    spark.range(3).write.parquet(f"{tmp_path}/whole")
    half = tmp_path / "half" / "_temporary" / "0"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"")
    assert fs.has_parquet(spark, f"{tmp_path}/whole") and fs.is_complete(spark, f"{tmp_path}/whole")
    assert not fs.has_parquet(spark, f"{tmp_path}/half") and not fs.is_complete(spark, f"{tmp_path}/half")


def test_remote_files_are_fetched_by_default(spark, tmp_path):
    (tmp_path / "LOJA.csv").write_bytes(b"A;B\n1;2\n\n3;4\n")  # made up for the test
    url = (tmp_path / "LOJA.csv").as_uri()
    manifest = spark.createDataFrame([(url,), (url,), (None,)], "url string")
    rows = remote.remote_csv_scan(manifest).orderBy("line_no").collect()
    assert [(r.line_no, r.table_name, r.cells) for r in rows] == [(2, "LOJA", {"A": "1", "B": "2"}), (4, "LOJA", {"A": "3", "B": "4"})]
    with pytest.raises(OSError):
        remote.fetch_url((tmp_path / "missing.csv").as_uri(), attempts=1)
