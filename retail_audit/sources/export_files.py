"""Landed CSV export files, held as a table of raw lines.

A landing table has one row per physical line: (file_path, line_no, line
bytes).  Each file carries its own dialect: delimiter, encoding and header.
Profiling and parsing are grouped and joined by file, so files of any count
and size are spread over the cluster; only per-file summaries are joined
back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit.session import materialize

UTF8_BOM_HEX = "EFBBBF"

# Windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F.  These are the
# characters of the defined bytes in that range, in byte order:
# 80 82 83 84 85 86 87 88 89 8A 8B 8C 8E 91 92 93 94 95 96 97 98 99 9A 9B 9C 9E 9F
CP1252_HIGH_BYTES = "\x80\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x8b\x8c\x8e\x91\x92\x93\x94\x95\x96\x97\x98\x99\x9a\x9b\x9c\x9e\x9f"
CP1252_HIGH_CHARS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"


def _has_bom(line: Column) -> Column:
    return F.substring(line, 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX))


def _count_byte(line: Column, ch: str) -> Column:
    s = line.cast("string")
    return F.octet_length(s) - F.octet_length(F.replace(s, F.lit(ch), F.lit("")))


def table_name_of(path: Column) -> Column:
    """The file name without a final '.csv'; case and spaces kept."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.csv$", "")


def csv_profile(lines: DataFrame) -> DataFrame:
    """Per file: delimiter, encoding, table name, line count and byte-order mark."""
    return file_profiles(lines).drop("first_line", "header_line")


def file_profiles(lines: DataFrame) -> DataFrame:
    """csv_profile, with the number and the bytes of each file's first line.

    The delimiter is ';' when the header holds more ';' than ',' bytes.  The
    encoding is UTF-8 when every line is valid UTF-8, else Windows-1252.
    """
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("first_line"),
        F.min_by("line", "line_no").alias("_header"),
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("_utf8"),
    )
    return per_file.select(
        "file_path",
        F.when(_count_byte(F.col("_header"), ";") > _count_byte(F.col("_header"), ","), F.lit(";"))
        .otherwise(F.lit(","))
        .alias("delimiter"),
        F.when(F.col("_utf8"), F.lit("utf-8")).otherwise(F.lit("cp1252")).alias("encoding"),
        table_name_of(F.col("file_path")).alias("table_name"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.coalesce(_has_bom(F.col("_header")), F.lit(False)).alias("has_bom"),
        "first_line",
        F.col("_header").alias("header_line"),
    )


def decode_line(line: Column, encoding: Column) -> Column:
    """Text of a line in its file's encoding, without a leading BOM or one trailing CR."""
    body = F.when(_has_bom(line), F.substring(line, 4, 2147483647)).otherwise(line)
    text = F.when(encoding == "utf-8", body.cast("string")).otherwise(
        F.translate(F.decode(body, "ISO-8859-1"), CP1252_HIGH_BYTES, CP1252_HIGH_CHARS)
    )
    return F.regexp_replace(text, r"\r\z", "")


def _field_schema(width: int) -> str:
    return ", ".join(f"f{i} string" for i in range(width))


def split_fields(text: Column, delimiter: Column, width: int) -> Column:
    """The line's fields in `width` slots, NULL where it has fewer."""

    def split_at(sep: str) -> Column:
        parsed = F.from_csv(text, _field_schema(width), {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
        # One-element array: the line is parsed once and its fields are then taken by name.
        return F.transform(F.array(parsed), lambda p: F.array(*[p.getField(f"f{i}") for i in range(width)]))[0]

    return F.when(delimiter == ";", split_at(";")).otherwise(split_at(","))


def header_width(profiles: DataFrame) -> int:
    """An upper bound of the header field count over all files (one scalar to the driver)."""
    h = F.col("header_line")
    n = profiles.agg(F.max(F.greatest(_count_byte(h, ";"), _count_byte(h, ",")) + 1)).first()[0]
    return int(n or 1)


def _named_width(header: Column) -> Column:
    """Fields up to the last one with a name; names may be missing before it."""
    named = F.transform(F.reverse(header), lambda name: name.isNotNull())
    first = F.array_position(named, F.lit(True))
    return F.when(first > 0, F.size(header) - first + 1).otherwise(0).cast("int")


def parsed_rows(lines: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Data rows of every file: file_path, line_no, table_name, header (array) and values (array).

    values has one slot per header name, NULL for missing fields; extra
    fields are dropped.  Empty lines give no row.  `profiles` is a stored copy
    of file_profiles; without it one is written.
    """
    if profiles is None:
        profiles = materialize(file_profiles(lines), lines.sparkSession, "file-profiles")
    width = header_width(profiles)
    names = split_fields(decode_line(F.col("header_line"), F.col("encoding")), F.col("delimiter"), width)
    files = profiles.withColumn("names", names).select(
        "file_path", "table_name", "delimiter", "encoding", "first_line", F.slice("names", 1, _named_width(F.col("names"))).alias("header")
    )
    data = (
        lines.join(files, "file_path")
        .filter(F.col("line_no") != F.col("first_line"))
        .withColumn("text", decode_line(F.col("line"), F.col("encoding")))
        .filter(F.col("text") != "")
    )
    values = F.slice(split_fields(F.col("text"), F.col("delimiter"), width), 1, F.size("header"))
    return data.select("file_path", "line_no", "table_name", "header", values.alias("values"))


def cells_map(header: Column, values: Column) -> Column:
    """map header name -> value; a repeated or NULL name keeps its first position only."""
    entries = F.arrays_zip(header.alias("k"), values.alias("v"))
    unique = F.filter(
        entries,
        lambda e, i: e["k"].isNotNull() & (F.array_position(header, e["k"]) == i + 1),
    )
    return F.map_from_entries(F.transform(unique, lambda e: F.struct(e["k"], e["v"])))


def csv_scan(lines: DataFrame) -> DataFrame:
    """Every data row of every landed file as (file_path, line_no, table_name, cells)."""
    rows = parsed_rows(lines)
    return rows.select("file_path", "line_no", "table_name", cells_map(F.col("header"), F.col("values")).alias("cells"))


LINES_SCHEMA = "file_path string, line_no bigint, line binary"


# Lines of one file that are passed on at once.
_LINES_AT_ONCE = 100_000


def line_frames(path: str, content: bytes):
    """A file's lines as pandas frames of bounded size; a final newline starts no line."""
    import pandas as pd

    lines = content.split(b"\n")
    if lines[-1] == b"":
        lines.pop()
    for at in range(0, len(lines), _LINES_AT_ONCE):
        some = lines[at : at + _LINES_AT_ONCE]
        yield pd.DataFrame({"file_path": path, "line_no": range(at + 1, at + 1 + len(some)), "line": some})


def _split_file_lines(batches):
    for files in batches:
        for path, content in zip(files["file_path"], files["content"], strict=True):
            yield from line_frames(path, bytes(content))


def land_directory(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """A landing table of the CSV files under `path`: one row per line, paths relative to `path`.

    A final newline ends the last line; it does not start an empty one.

    Executors read each file whole as bytes and split it at newline bytes, so
    any encoding survives; no file passes through the driver.
    """
    root = path.rstrip("/").removeprefix("file:") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    plain = F.regexp_replace(F.col("path"), r"^file:", "")
    relative = F.when(plain.startswith(root), F.substring(plain, len(root) + 1, 1 << 30)).otherwise(plain)
    return files.select(relative.alias("file_path"), "content").mapInPandas(_split_file_lines, LINES_SCHEMA)


# Oracle SQL (DuckDB) of the file profile.

CSV_PROFILE_SQL = r"""
WITH h AS (SELECT file_path, arg_min(line, line_no) AS header, count(*) AS n_lines,
                  bool_and(try(decode(line)) IS NOT NULL) AS utf8
           FROM export_lines GROUP BY file_path)
SELECT file_path,
       CASE WHEN octet_length(header) - octet_length(replace(header::VARCHAR, ';', '')::BLOB) >
                 octet_length(header) - octet_length(replace(header::VARCHAR, ',', '')::BLOB) THEN ';' ELSE ',' END AS delimiter,
       CASE WHEN utf8 THEN 'utf-8' ELSE 'cp1252' END AS encoding,
       regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS table_name,
       n_lines, starts_with(hex(header), 'EFBBBF') AS has_bom
FROM h
"""
