"""DuckDB SQL equivalents of the exact exploration plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from shortlist.plans.shared_sql import finite, logged, union_all
from shortlist.schema import (
    AMOUNTS,
    CATEGORIES,
    NUMERIC_MEASURES,
    TRAIN_OFFERS,
    TableSpec,
)


def build_profile_sql(spec: TableSpec) -> str:
    """Build a subquery that profiles each column in the table's schema.

    Reports the data type, missing and distinct counts, and the most frequent value's share.
    """

    def build_column_sql(name: str, dtype: str) -> str:
        value_expr = f"if(isnan({name}), NULL, {name})" if dtype == "double" else name
        return f"""
        SELECT '{name}' AS name_cols, '{dtype}' AS dtypes,
               coalesce(sum(n) FILTER (x IS NULL), 0)::BIGINT AS isna, count(x) AS n_unique,
               max(n) FILTER (x IS NOT NULL) / sum(n) FILTER (x IS NOT NULL) AS top_share
        FROM (SELECT {value_expr} AS x, count(*) AS n FROM {spec.name} GROUP BY x)"""

    return f"({union_all(build_column_sql(f.name, f.dataType.simpleString()) for f in spec.schema)})"


def _build_unpivot_sql(
    columns: Sequence[str], transform: Callable[[str], str], table: str
) -> str:
    return union_all(
        f"SELECT '{name}' AS name_cols, request_id, variant_no, {transform(name)} AS x FROM {table}"
        for name in columns
    )


_AMOUNT_FENCES_CTES = f"""
amounts AS ({_build_unpivot_sql(AMOUNTS, finite, "train_offers")}),
quartiles AS (
    SELECT name_cols, quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3
    FROM amounts GROUP BY name_cols
),
fenced AS (
    SELECT *, x / 1e6 > if(name_cols = 'offer_limit', 100, 200) AS very_large,
           CASE WHEN x < q1 - 1.5 * (q3 - q1) THEN 'low'
                WHEN x > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM amounts JOIN quartiles USING (name_cols)
)"""

EXPLORE_OFFERS = f"""
WITH {_AMOUNT_FENCES_CTES},
boxes AS (
    SELECT name_cols, count(*) FILTER (very_large) AS very_large,
           min(q1) / 1e6 AS q1, min(q2) / 1e6 AS q2, min(q3) / 1e6 AS q3,
           min(x) FILTER (side IS NULL) / 1e6 AS low_whisker,
           max(x) FILTER (side IS NULL) / 1e6 AS high_whisker, count(side) AS outliers
    FROM fenced GROUP BY name_cols
)
SELECT * EXCLUDE (top_share) FROM {build_profile_sql(TRAIN_OFFERS)} LEFT JOIN boxes USING (name_cols)
"""

AMOUNT_OUTLIER_OFFERS = f"""
WITH {_AMOUNT_FENCES_CTES}
SELECT name_cols, request_id, variant_no, side, x / 1e6 AS millions, very_large
FROM fenced WHERE side IS NOT NULL
"""

AMOUNT_HISTOGRAMS = f"""
WITH amounts AS (FROM ({_build_unpivot_sql(AMOUNTS, logged, "train_offers")}) WHERE x IS NOT NULL),
extents AS (
    SELECT name_cols, count(*) AS n, min(x) AS low, max(x) AS high, high - low AS r,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM amounts GROUP BY name_cols
),
layouts AS (
    SELECT name_cols, if(r = 0, low - 0.5, low) AS first, if(r = 0, high + 0.5, high) AS last,
           least(r / (log2(n) + 1), greatest(2 * iqr / cbrt(n), r / (2 * sqrt(n)))) AS w,
           if(r = 0, 1, ceil(r / w))::INT AS bins
    FROM extents
),
edges AS (
    SELECT name_cols, bin_no::INT AS bin_no, bin_no = bins AS is_last,
           first + (bin_no - 1) * ((last - first) / bins) AS bin_low,
           first + bin_no * ((last - first) / bins) AS bin_high
    FROM (SELECT *, unnest(range(1, bins + 1)) AS bin_no FROM layouts)
),
frequencies AS (SELECT name_cols, x, count(*) AS n FROM amounts GROUP BY ALL)
SELECT e.name_cols, bin_no, bin_low, bin_high, coalesce(sum(n), 0)::BIGINT AS row_count
FROM edges e LEFT JOIN frequencies f
    ON e.name_cols = f.name_cols AND x >= bin_low AND x < if(is_last, 'inf'::DOUBLE, bin_high)
GROUP BY ALL
"""

_CATEGORY_VALUES = union_all(
    f"SELECT '{dataset}' AS dataset, '{name}' AS name_cols, {name} AS category FROM {dataset}_offers"
    for dataset in ("train", "test")
    for name in CATEGORIES
)

CATEGORY_DOMAINS = f"""
SELECT name_cols, category, count(*) FILTER (dataset = 'train') AS train_rows,
       count(*) FILTER (dataset = 'test') AS test_rows,
       category IS NOT NULL AND train_rows = 0 AS is_unseen
FROM ({_CATEGORY_VALUES})
GROUP BY name_cols, category
"""

COMPARE_TRAIN_TEST_PROFILES = union_all(f"""
    SELECT '{dataset}' AS dataset, name_cols, count(*) - count(x) AS isna, count(x) AS n_values,
           count(DISTINCT x) AS n_unique, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           median(x) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM ({_build_unpivot_sql(NUMERIC_MEASURES, finite, f"{dataset}_offers")})
    GROUP BY name_cols""" for dataset in ("train", "test"))
