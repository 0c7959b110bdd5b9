"""DuckDB SQL stating what the profiling jobs return, generated from the
declared schemas and the per-table profile specs.  Used to test the Spark jobs."""

from __future__ import annotations

from tessera.plans.profile import PROFILED_TABLES, PROFILES
from tessera.plans.star_sql import STAR_CTES, with_ctes
from tessera.schemas import RAW_TABLES, TIMESTAMP_TEXT_COLUMNS, raw_schema

_NUMERIC = {"int", "bigint", "double", "smallint", "tinyint", "float"}
_TS_TEXT_PARSE = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                  "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_SERIES = {"product_volume": "CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm"}


def _fields(table: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in raw_schema(table).fields]


def summary_sql(table: str) -> str:
    parts = []
    for i, (c, t) in enumerate(_fields(table)):
        if t in _NUMERIC:
            stats = (f"CAST(avg({c}) AS DOUBLE), CAST(stddev_samp({c}) AS DOUBLE), "
                     f"CAST(min({c}) AS DOUBLE), CAST(quantile_cont({c}, 0.25) AS DOUBLE), "
                     f"CAST(quantile_cont({c}, 0.5) AS DOUBLE), CAST(quantile_cont({c}, 0.75) AS DOUBLE), "
                     f"CAST(max({c}) AS DOUBLE)")
        else:
            stats = ", ".join(["CAST(NULL AS DOUBLE)"] * 7)
        parts.append(f"SELECT CAST({i + 1} AS INTEGER), '{c}', '{t}', count({c}), "
                     f"count(*) - count({c}), {stats} FROM {table}")
    cols = ("ordinal, column_name, data_type, n_non_null, n_null, mean, std, min, p25, p50, "
            "p75, max")
    return (f"SELECT * FROM ({' UNION ALL '.join(parts)}) AS s({cols})")


def uniqueness_sql(table: str, columns) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
             f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS n_distinct "
             f"FROM {table}" for c in columns]
    return (f"SELECT table_name, column_name, n_rows, n_distinct, n_rows = n_distinct AS is_unique "
            f"FROM ({' UNION ALL '.join(parts)})")


def duplicates_sql(table: str, keys) -> str:
    k = ", ".join(keys)
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"(SELECT count(*) FROM {table}) AS n_rows, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) "
            f"AS n_duplicates")


def _text(c: str, t: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if t.startswith("timestamp") else f"CAST({c} AS VARCHAR)"


def frequencies_sql(table: str, column: str) -> str:
    t = dict(_fields(table))[column]
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, value, n, "
            f"row_number() OVER (ORDER BY n DESC, value) AS rank FROM "
            f"(SELECT {_text(column, t)} AS value, count(*) AS n FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column})")


def date_range_sql(table: str, columns) -> str:
    ts = TIMESTAMP_TEXT_COLUMNS.get(table, ())
    exprs = [(_TS_TEXT_PARSE.format(c=c) if c in ts else c) for c in columns]
    union = " UNION ALL ".join(f"SELECT {e} AS x FROM {table}" for e in exprs)
    return (f"SELECT '{table}' AS table_name, CAST(min(x) AS TIMESTAMP) AS min_ts, "
            f"CAST(max(x) AS TIMESTAMP) AS max_ts FROM ({union})")


def histogram_sql(table: str, bins: dict[str, int]) -> str:
    parts = []
    for c, n in bins.items():
        expr = _SERIES.get(c, c)
        parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, * FROM (
  WITH v AS (SELECT CAST({expr} AS DOUBLE) AS x FROM {table} WHERE {expr} IS NOT NULL),
  b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
  g AS (SELECT x, lo, hi, (hi - lo) / {n} AS w,
               least(CAST(floor((x - lo) / (hi - lo) * {n}) AS BIGINT), {n - 1}) AS i0 FROM v, b),
  d AS (SELECT x, w, lo, CASE WHEN x < i0 * w + lo THEN i0 - 1 ELSE i0 END AS i1 FROM g),
  f AS (SELECT CASE WHEN i1 < {n - 1} AND x >= (i1 + 1) * w + lo THEN i1 + 1 ELSE i1 END AS bin FROM d),
  c AS (SELECT bin, count(*) AS n FROM f GROUP BY bin)
  SELECT CAST(r.range AS BIGINT) AS bin, r.range * ((hi - lo) / {n}) + lo AS lower_edge,
         (r.range + 1) * ((hi - lo) / {n}) + lo AS upper_edge, coalesce(c.n, 0) AS n
  FROM b, range({n}) r LEFT JOIN c ON c.bin = r.range)""")
    return " UNION ALL ".join(parts)


def categorical_sql(table: str) -> str:
    union = " UNION ALL ".join(
        f"SELECT {i} AS o, '{c}' AS column_name, {_text(c, t)} AS value FROM {table}"
        for i, (c, t) in enumerate(_fields(table)))
    return f"""WITH l AS ({union}),
  c AS (SELECT o, column_name, value, count(*) AS cnt FROM l WHERE value IS NOT NULL GROUP BY ALL),
  names AS (SELECT DISTINCT o, column_name FROM l)
  SELECT n.column_name, coalesce(sum(c.cnt), 0)::BIGINT AS n, count(c.value) AS n_unique,
         arg_min(c.value, (-c.cnt, c.value)) AS top, max(c.cnt) AS freq
  FROM names n LEFT JOIN c USING (o, column_name) GROUP BY n.column_name"""


def exact_duplicates_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeats"
        for t in RAW_TABLES)


PROFILE_SUMMARY_SQL = {t: summary_sql(t) for t in PROFILED_TABLES}

PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, * FROM ({summary_sql(t)})" for t in PROFILED_TABLES)

KEY_UNIQUENESS_CHECKS_SQL = " UNION ALL ".join(
    uniqueness_sql(t, PROFILES[t].unique) for t in PROFILED_TABLES if PROFILES[t].unique)

COMPOSITE_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    duplicates_sql(t, PROFILES[t].composite_key) for t in PROFILED_TABLES if PROFILES[t].composite_key)

VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({frequencies_sql(t, c)})" for t in PROFILED_TABLES for c in PROFILES[t].frequencies)

DATE_RANGES_SQL = " UNION ALL ".join(
    date_range_sql(t, PROFILES[t].date_range) for t in PROFILED_TABLES if PROFILES[t].date_range)

HISTOGRAMS_SQL = " UNION ALL ".join(
    histogram_sql(t, PROFILES[t].histograms) for t in PROFILED_TABLES if PROFILES[t].histograms)

DESCRIBE_CATEGORICAL_ORDERS_SQL = categorical_sql("market_orders")

EXACT_DUPLICATE_ROWS_SQL = exact_duplicates_sql()

ROW_COUNT_RECONCILIATION_SQL = with_ctes(STAR_CTES, body="""
SELECT 'order_items' AS table_name, count(*) AS n_rows, CAST(7 AS BIGINT) AS n_columns FROM order_items
UNION ALL SELECT 'market_orders', count(*), 8 FROM market_orders
UNION ALL SELECT 'fact_order_items', count(*), 20 FROM fact_order_items""")
