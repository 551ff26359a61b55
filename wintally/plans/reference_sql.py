"""DuckDB SQL that states what a windowed-statistics query returns.

Used as an independent check of the Spark jobs: the SQL computes windows by
epoch arithmetic over every candidate start, and the median with
``quantile_disc`` (the lower median, rank ceil(n/2)).  Tables are DuckDB views
named as the Parquet tables.
"""

from __future__ import annotations

_OPS = {"greater": ">", "less": "<", "equal": "="}


def window_stats_sql(
    *,
    table: str,
    time_column: str,
    filter_column: str,
    comparison: str,
    threshold,
    group_column: str,
    measure: str,
    window_s: int,
    slide_s: int,
    condition: str,
    integer_measure: bool = False,
    min_count: int = 1,
    group_as_text: bool = False,
) -> str:
    """Window statistics of one query as DuckDB SQL."""
    k = -(-window_s // slide_s)
    length_us = window_s * 1_000_000
    slide_us = slide_s * 1_000_000
    total = "CAST(sum(x) AS BIGINT)" if integer_measure else "sum(x)"
    group = f'CAST("{group_column}" AS VARCHAR)' if group_as_text else f'"{group_column}"'
    having = f"HAVING count(*) >= {min_count}" if min_count > 1 else ""
    cond = condition.replace("'", "''")
    return f"""
WITH kept AS (
  SELECT {group} AS g, "{measure}" AS x, epoch_us("{time_column}") AS t
  FROM {table}
  WHERE "{filter_column}" {_OPS[comparison]} {threshold} AND "{time_column}" IS NOT NULL
),
candidates AS (
  SELECT g, x, t, (t - (((t % {slide_us}) + {slide_us}) % {slide_us})) - r.k * {slide_us} AS w
  FROM kept, range({k}) AS r(k)
)
SELECT make_timestamp(w) AS window_start,
       make_timestamp(w + {length_us}) AS window_end,
       g AS group_value,
       count(*) AS "count",
       {total} AS "sum",
       min(x) AS "min",
       max(x) AS "max",
       avg(x) AS "avg",
       coalesce(stddev_samp(x), 0.0) AS "stddev",
       coalesce(var_samp(x), 0.0) AS "variance",
       quantile_disc(x, 0.5) AS "median",
       '{cond}' AS "condition",
       '{group_column}' AS group_column_name
FROM candidates
WHERE t < w + {length_us}
GROUP BY w, g
{having}
"""
