"""DuckDB renderings of the cleaning rules, used to build oracle SQL.

They restate in SQL what the column expressions of ``retail_audit.functions``
compute, so tests can compare a Spark job with an independent engine.
"""

from __future__ import annotations

from retail_audit.functions.money import PLAIN_COMMA, PLAIN_DOT, THOUSANDS_COMMA
from retail_audit.functions.text import MISSING_TOKENS, TEXT_REPAIRS, WHITESPACE_CLASS

_EDGE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in MISSING_TOKENS)


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, {_q(_EDGE)}, '', 'g')"


def sql_clean(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({_TOKENS}) THEN NULL ELSE nullif({sql_strip(x)}, '') END)"


def sql_repair(x: str) -> str:
    out = x
    for search, replacement in TEXT_REPAIRS:
        out = f"replace({out}, {_q(search)}, {_q(replacement)})"
    return out


def sql_amount(x: str) -> str:
    s = f"regexp_replace(replace({x}, 'R$', ''), {_q(WHITESPACE_CLASS)}, '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({s}, {_q(THOUSANDS_COMMA)}) "
        f"THEN try_cast(replace(replace({s}, '.', ''), ',', '.') AS DECIMAL(18,2)) "
        f"WHEN regexp_matches({s}, {_q(PLAIN_COMMA)}) THEN try_cast(replace({s}, ',', '.') AS DECIMAL(18,2)) "
        f"WHEN regexp_matches({s}, {_q(PLAIN_DOT)}) THEN try_cast({s} AS DECIMAL(18,2)) END)"
    )


_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?$"
_DMY = r"^(\d{1,2})/(\d{1,2})(?:/(\d{4}|\d{2}))?$"


def sql_ts(x: str, default_year: int = 2025) -> str:
    s = sql_strip(x)

    def part(p: str, i: int) -> str:
        return f"nullif(regexp_extract({s}, {_q(p)}, {i}), '')"

    y_txt = part(_DMY, 3)
    dmy_year = (
        f"(CASE WHEN {y_txt} IS NULL THEN {default_year} "
        f"WHEN length({y_txt}) = 2 THEN 2000 + CAST({y_txt} AS INT) ELSE CAST({y_txt} AS INT) END)"
    )
    iso_text = (
        f"printf('%s-%s-%s %s:%s:%s', {part(_ISO, 1)}, {part(_ISO, 2)}, {part(_ISO, 3)}, "
        f"coalesce({part(_ISO, 4)}, '00'), coalesce({part(_ISO, 5)}, '00'), coalesce({part(_ISO, 6)}, '00'))"
    )
    dmy_text = (
        f"printf('%04d-%02d-%02d 00:00:00', {dmy_year}, CAST({part(_DMY, 2)} AS INT), CAST({part(_DMY, 1)} AS INT))"
    )
    return (
        f"(CASE WHEN regexp_matches({s}, {_q(_ISO)}) THEN try_cast({iso_text} AS TIMESTAMP) "
        f"WHEN regexp_matches({s}, {_q(_DMY)}) THEN try_cast({dmy_text} AS TIMESTAMP) END)"
    )


def sql_fingerprint(cols: list[str]) -> str:
    parts = ", ".join(f"coalesce({sql_clean(sql_repair(c))}, 'nan')" for c in cols)
    return f"sha256(concat_ws('|', {parts}))"


def sql_pct(num: str, den: str) -> str:
    """100 * num / den rounded half up to 2 decimals, as DECIMAL(5,2)."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN CAST(0 AS DECIMAL(5,2)) ELSE "
        f"CAST(((CAST({num} AS HUGEINT) * 20000 + ({den})) // (2 * ({den}))) / 100.0 AS DECIMAL(5,2)) END)"
    )
