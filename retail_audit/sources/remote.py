"""Landing CSV exports listed by URL, including spreadsheet share links.

A spreadsheet link '/spreadsheets/d/<id>/...' becomes its CSV export URL
'/spreadsheets/d/<id>/export?format=csv&gid=<gid>' (gid from the query
string or fragment, default 0), named after the sheet's title with spaces
as '_' or else 'planilha_<id>'.  Other URLs are fetched as given and named
by their last path segment.  Fetching runs on the executors, so downloads
spread over the cluster.
"""

from __future__ import annotations

import hashlib
import time
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_audit.session import materialize
from retail_audit.sources.export_files import LINES_SCHEMA, csv_scan, line_frames

SHEET_ID = r"/spreadsheets/d/([^/?#]+)"
SHEET_GID = r"[?&#]gid=(\d+)"


def resolve_manifest(manifest: DataFrame, url_col: str = "url") -> DataFrame:
    """Per URL: export_url, sheet_id, gid and the fallback table name (before any title lookup)."""
    url = F.trim(F.col(url_col))
    sheet_id = F.nullif(F.regexp_extract(url, SHEET_ID, 1), F.lit(""))
    gid = F.coalesce(F.nullif(F.regexp_extract(url, SHEET_GID, 1), F.lit("")), F.lit("0"))
    base = F.regexp_extract(url, r"^(.*?/spreadsheets/d/[^/?#]+)", 1)
    export = F.when(sheet_id.isNotNull(), F.concat(base, F.lit("/export?format=csv&gid="), gid)).otherwise(url)
    path_only = F.regexp_replace(url, r"[?#].*$", "")
    last_segment = F.regexp_extract(path_only, r"([^/]+)/*$", 1)
    name = F.when(sheet_id.isNotNull(), F.concat(F.lit("planilha_"), sheet_id)).otherwise(last_segment)
    return manifest.select(
        url.alias("url"), export.alias("export_url"), sheet_id.alias("sheet_id"), gid.alias("gid"), name.alias("name")
    )


def fetch_url(url: str, timeout: float = 30.0, attempts: int = 3) -> bytes:
    """Download one file; connection faults and server errors are tried again after a pause."""
    for attempt in range(1, attempts + 1):
        try:
            with urlopen(url, timeout=timeout) as response:
                return response.read()
        except OSError as fault:  # covers URLError and timeouts
            refused = isinstance(fault, HTTPError) and fault.code < 500 and fault.code != 429
            if refused or attempt == attempts:
                raise
            time.sleep(2**attempt)
    raise ValueError("attempts must be at least 1")


def _fetcher(fetch, title):
    def run(batches):
        for files in batches:
            for url, export_url, sheet_id, gid, name in files.itertuples(index=False):
                if sheet_id is not None and title is not None:
                    name = (title(sheet_id, gid) or name).replace(" ", "_")
                file_name = name if name.lower().endswith(".csv") else f"{name}.csv"
                folder = "remote/" + hashlib.sha1(url.encode("utf-8")).hexdigest()[:12]
                yield from line_frames(f"{folder}/{file_name}", bytes(fetch(export_url)))

    return run


def land_remote(manifest: DataFrame, fetch=fetch_url, title=None, url_col: str = "url") -> DataFrame:
    """A stored landing table of the export lines of every URL in `manifest`.

    `fetch(url) -> bytes` downloads one file; `title(sheet_id, gid) -> str`
    (optional) gives a spreadsheet's title.  Both run on executors, once per
    distinct URL unless a task is repeated.
    """
    files = resolve_manifest(manifest, url_col).dropna(subset=["url"]).dropDuplicates(["url"])
    return materialize(files.mapInPandas(_fetcher(fetch, title), LINES_SCHEMA), manifest.sparkSession, "landed")


def remote_csv_scan(manifest: DataFrame, fetch=fetch_url, title=None, url_col: str = "url") -> DataFrame:
    """Fetch every listed export and parse it as csv_scan does."""
    return csv_scan(land_remote(manifest, fetch, title, url_col))
