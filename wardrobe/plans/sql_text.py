"""Builders for the reference SQL constants of the report modules (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Sequence

# DuckDB type names and the Spark SQL names the profiles report.
_TYPE_NAMES = "CASE lower(column_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' " \
              "WHEN 'bigint' THEN 'bigint' ELSE lower(column_type) END"


def profile_sql(table: str, columns: Sequence[str]) -> str:
    parts = [f"""SELECT '{c}' AS "column",
  (SELECT {_TYPE_NAMES} FROM (DESCRIBE SELECT * FROM {table}) WHERE column_name = '{c}') AS dtype,
  count(*) AS n_rows, CAST({len(columns)} AS INTEGER) AS n_cols,
  count(*) FILTER (WHERE "{c}" IS NULL) AS n_null FROM {table}""" for c in columns]
    return "\nUNION ALL\n".join(parts)


def describe_sql(table: str, columns: Sequence[str],
                 percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> str:
    def one(c: str) -> str:
        pcts = ", ".join(f'quantile_cont("{c}", {q}) AS p{round(q * 100)}' for q in percentiles)
        return (f"""SELECT '{c}' AS "column", count("{c}") AS count, avg("{c}") AS mean, """
                f"""stddev_samp("{c}") AS std, CAST(min("{c}") AS DOUBLE) AS min, {pcts}, """
                f"""CAST(max("{c}") AS DOUBLE) AS max FROM {table}""")
    return "\nUNION ALL\n".join(one(c) for c in columns)


def shares_sql(table: str, column: str) -> str:
    return f"""
SELECT {column}, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM {table}) AS ratio
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
"""


def breakdown_sql(table: str, a: str, b: str) -> str:
    return f"""
SELECT {a}, {b}, count(*) AS count FROM {table}
WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}
"""


def box_sql(source: str, box: tuple[float, float] | None = None) -> str:
    """Box statistics over ``source``, a query with one column ``x``."""
    lo, hi = box or (0.25, 0.75)
    return f"""
WITH v AS ({source}),
s AS (SELECT count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
             quantile_cont(x, {lo}) AS box_lo, quantile_cont(x, {hi}) AS box_hi FROM v),
r AS (SELECT max(x) FILTER (WHERE x <= s.q3 + 1.5 * (s.q3 - s.q1)) AS hi_val,
             min(x) FILTER (WHERE x >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lo_val FROM v, s),
w AS (SELECT CASE WHEN hi_val IS NULL OR hi_val < s.q3 THEN s.q3 ELSE hi_val END AS whishi,
             CASE WHEN lo_val IS NULL OR lo_val > s.q1 THEN s.q1 ELSE lo_val END AS whislo
      FROM r, s),
f AS (SELECT count(*) FILTER (WHERE x < w.whislo OR x > w.whishi) AS n_fliers FROM v, w)
SELECT s.n, s.mean, s.med, s.box_lo AS q1, s.box_hi AS q3, s.q3 - s.q1 AS iqr,
       w.whislo, w.whishi,
       s.med - 1.57 * (s.q3 - s.q1) / sqrt(s.n) AS cilo,
       s.med + 1.57 * (s.q3 - s.q1) / sqrt(s.n) AS cihi, f.n_fliers
FROM s, w, f
"""


def histogram_sql(source: str, bins: str) -> str:
    """Equal-width histogram over ``source`` (one column ``x``); ``bins`` is a SQL
    expression over the columns n, lo, hi, iqr of the statistics row."""
    return f"""
WITH v AS (SELECT x FROM ({source}) WHERE x IS NOT NULL),
st AS (SELECT count(x) AS n, min(x) AS lo0, max(x) AS hi,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v),
e AS (SELECT CASE WHEN lo0 = hi THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi THEN 1.0 ELSE hi - lo0 END AS r,
             CAST(CASE WHEN lo0 = hi THEN 1 ELSE {bins} END AS INTEGER) AS bins
      FROM (SELECT n, lo0, lo0 AS lo, hi, iqr FROM st) WHERE n > 0),
c AS (SELECT CAST(least(floor((x - e.lo) / e.r * e.bins), e.bins - 1) AS INTEGER) AS bin,
             count(*) AS count FROM v, e GROUP BY 1),
b AS (SELECT CAST(unnest(range(e.bins)) AS INTEGER) AS bin FROM e)
SELECT b.bin, e.lo + b.bin * e.r / e.bins AS bin_lo, e.lo + (b.bin + 1) * e.r / e.bins AS bin_hi,
       coalesce(c.count, 0) AS count
FROM b CROSS JOIN e LEFT JOIN c USING (bin)
"""


def fences_sql(source: str, settings: Sequence[tuple[float, float]]) -> str:
    parts = [f"""SELECT {q1} AS q1, {q3} AS q3, quantile_cont(x, {q1}) AS quantile_low,
       quantile_cont(x, {q3}) AS quantile_high,
       quantile_cont(x, {q3}) - quantile_cont(x, {q1}) AS iqr,
       quantile_cont(x, {q1}) - 1.5 * (quantile_cont(x, {q3}) - quantile_cont(x, {q1})) AS low_limit,
       quantile_cont(x, {q3}) + 1.5 * (quantile_cont(x, {q3}) - quantile_cont(x, {q1})) AS up_limit
FROM ({source})""" for q1, q3 in settings]
    return "\nUNION ALL\n".join(parts)


def head_tail_sql(table: str, key: str, columns: Sequence[str]) -> str:
    """SQL for the first and last five rows of ``table`` in the order of a unique ``key``."""
    picked = ", ".join(columns)
    side = ("(SELECT '{0}' AS side, CAST(row_number() OVER (ORDER BY {1}{2}) AS INTEGER) AS pos, {3}"
            " FROM {4} QUALIFY pos <= 5)")
    return " UNION ALL ".join(side.format(name, key, order, picked, table)
                              for name, order in (("head", ""), ("tail", " DESC")))
