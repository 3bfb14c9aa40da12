"""Mixed-format date text read as TIMESTAMP_NTZ.

Accepted forms of the trimmed cell: ISO date, ISO date-time with a space or
'T', D/M/YYYY, D/M/YY (year 2000+YY) and D/M (a given default year).  The
whole cell must match and name a real calendar date and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_audit.functions.text import strip_space

ISO_FORM = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"
DMY_FORM = r"^\d{1,2}/\d{1,2}(/(\d{4}|\d{2}))?$"
STRICT_DMY_FORM = r"^\d{1,2}/\d{1,2}/\d{4}$"
_SEPARATORS = r"[-/: T]"


def _at(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i)).cast("int")


def _from_parts(form: Column, parts: Column, default_year: int) -> Column:
    """Timestamp from the split cell; `form` is 1 for ISO, 2 for day/month[/year]."""
    dmy_year_text = F.try_element_at(parts, F.lit(3))
    dmy_year = (
        F.when(dmy_year_text.isNull(), F.lit(default_year))
        .when(F.length(dmy_year_text) == 2, F.lit(2000) + dmy_year_text.cast("int"))
        .otherwise(dmy_year_text.cast("int"))
    )
    iso = form == 1
    year = F.when(iso, _at(parts, 1)).when(form == 2, dmy_year)
    month = F.when(iso, _at(parts, 2)).otherwise(_at(parts, 2))
    day = F.when(iso, _at(parts, 3)).otherwise(_at(parts, 1))
    hour = F.when(iso, F.coalesce(_at(parts, 4), F.lit(0))).otherwise(F.lit(0))
    minute = F.when(iso, F.coalesce(_at(parts, 5), F.lit(0))).otherwise(F.lit(0))
    second = F.when(iso, F.coalesce(_at(parts, 6), F.lit(0))).otherwise(F.lit(0))
    return F.when(form.isNotNull(), F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _form(s: Column) -> Column:
    return F.when(s.rlike(ISO_FORM), F.lit(1)).when(s.rlike(DMY_FORM), F.lit(2))


def parse_event_ts(c: Column, default_year: int = 2025) -> Column:
    """Timestamp of the cell, or NULL when missing or not a valid date (single expression).

    Tables should use `with_event_ts`, which evaluates each step once per cell.
    """
    s = strip_space(c)
    return _from_parts(_form(s), F.split(s, _SEPARATORS), default_year)


def with_event_ts(df: DataFrame, source: str, keep: list[str], out: str = "event_ts", default_year: int = 2025) -> DataFrame:
    """Project `keep` plus `out`, the parsed timestamp of column `source`, in staged projections."""
    s = df.select(*keep, strip_space(F.col(source)).alias("_date_s"))
    p = s.select(*keep, _form(F.col("_date_s")).alias("_date_form"), F.split("_date_s", _SEPARATORS).alias("_date_parts"))
    return p.select(*keep, _from_parts(F.col("_date_form"), F.col("_date_parts"), default_year).alias(out))


def parse_strict_dmy(c: Column) -> Column:
    """DATE of a trimmed day/month/four-digit-year cell, else NULL."""
    s = strip_space(c)
    parts = F.split(s, "/")
    ts = F.try_make_timestamp_ntz(_at(parts, 3), _at(parts, 2), _at(parts, 1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(s.rlike(STRICT_DMY_FORM), ts).cast("date")
