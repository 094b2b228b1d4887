"""DuckDB SQL equivalents of the saved-model plans, using a recursive CTE for tree traversal."""

from __future__ import annotations

from shortlist.plans.features_sql import build_prepared_offers_sql
from shortlist.plans.shared_sql import LABELLED_OFFERS, ndcg, place
from shortlist.schema import CATEGORIES

_CATEGORY_COLUMNS = ", ".join(CATEGORIES)
_FEATURE_FAMILIES = "['none', 'rate', 'limit', 'term', 'eva', 'ncl', 'variant']"


def leaves(table: str, models: str, families: str = "['none']") -> str:
    """Build the ``leaves`` CTE: each offer's leaf in each tree, per masked feature family."""
    label = ", is_deal" if table == "train_offers" else ""
    return f"""RECURSIVE
offers AS (
    SELECT request_id AS request, variant_no AS variant,
           * EXCLUDE (app_id, request_id, offer_id, date_part, request_received{label})
    FROM {build_prepared_offers_sql(table)} QUALIFY row_number() OVER (PARTITION BY request_id, variant_no) = 1
),
cells AS MATERIALIZED (
    FROM (
        SELECT request, variant, COLUMNS(* EXCLUDE (request, variant, {_CATEGORY_COLUMNS}))::DOUBLE FROM offers
    ) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (request, variant))))
    UNION ALL BY NAME
    FROM (SELECT request, variant, {_CATEGORY_COLUMNS} FROM offers)
    UNPIVOT INCLUDE NULLS (category FOR feature IN ({_CATEGORY_COLUMNS}))
),
nodes AS MATERIALIZED (
    SELECT tree_id, model_name, tree_no, unnest(nodes, max_depth := 2)
    FROM (SELECT row_number() OVER () AS tree_id, model_name, tree_no, nodes FROM ranker_trees)
    WHERE model_name IN ({models})
),
walk AS (
    SELECT request, variant, unnest({families}) AS family, tree_id, node_no
    FROM offers, nodes WHERE node_no = 1
    UNION ALL
    SELECT request, variant, family, tree_id, 2 * node_no + 1 - (
        CASE WHEN contains(feature, family) OR (number IS NULL AND category IS NULL)
             THEN missing_left
             ELSE coalesce(number <= threshold, list_contains(categories, category)) END)::INT
    FROM walk JOIN nodes USING (tree_id, node_no)
    -- Every row matches; the outer join keeps the planner from pairing all nodes with all cells.
    LEFT JOIN cells USING (request, variant, feature)
    WHERE nodes.feature IS NOT NULL
),
leaves AS (
    SELECT request AS request_id, variant AS variant_no, family, model_name, tree_no, leaf_value
    FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL
)"""


def _build_mean_ndcg_sql(group_col: str) -> str:
    return f"""
    SELECT {group_col}, count(ndcg) AS requests, avg(ndcg) AS mean_ndcg,
           avg(hit) FILTER (ndcg IS NOT NULL) AS top_hit_share
    FROM (
        SELECT {group_col}, {ndcg()} AS ndcg, arg_min(deal, place) AS hit
        FROM (
            SELECT {group_col}, request_id, deal, {place(f"{group_col}, request_id")} AS place
            FROM scores JOIN {LABELLED_OFFERS} USING (request_id, variant_no)
        )
        GROUP BY {group_col}, request_id
    )
    GROUP BY {group_col}"""


SUBMIT_FROM_SAVED_MODEL = f"""
WITH {leaves("test_offers", "'leafwise'")}
SELECT request_id, variant_no, score
FROM test_offers
JOIN (SELECT request_id, variant_no, sum(leaf_value) AS score FROM leaves GROUP BY ALL)
    USING (request_id, variant_no)
"""

SUBMIT_FROM_SAVED_ENSEMBLE = f"""
WITH {leaves("test_offers", "'leafwise', 'depthwise'")},
scores AS (
    SELECT request_id, variant_no,
           sum(leaf_value) FILTER (model_name = 'leafwise') AS leafwise_score,
           sum(leaf_value) FILTER (model_name = 'depthwise') AS depthwise_score
    FROM leaves GROUP BY ALL
)
SELECT scores.*, 0.5 * leafwise_score + 0.5 * depthwise_score AS score
FROM test_offers JOIN scores USING (request_id, variant_no)
"""

SAVED_ENSEMBLE_NDCG = f"""
WITH {leaves("train_offers", "'leafwise', 'depthwise'")},
scores AS (
    SELECT model_name, request_id, variant_no, sum(leaf_value) AS score FROM leaves GROUP BY ALL
    UNION ALL
    SELECT 'ensemble', request_id, variant_no, sum(leaf_value) / 2 FROM leaves GROUP BY ALL
)
{_build_mean_ndcg_sql("model_name")}
"""

SAVED_MODEL_FEATURE_RELIANCE = f"""
WITH {leaves("train_offers", "'leafwise'", _FEATURE_FAMILIES)},
scores AS (
    SELECT family, request_id, variant_no, sum(leaf_value) AS score FROM leaves GROUP BY ALL
),
means AS ({_build_mean_ndcg_sql("family")})
SELECT family,
       (SELECT count(DISTINCT feature) FROM cells WHERE contains(feature, family))::INT AS blanked,
       mean_ndcg, max(mean_ndcg) FILTER (family = 'none') OVER () - mean_ndcg AS ndcg_loss
FROM means
"""

SAVED_MODEL_STOPPING_CURVE = f"""
WITH {leaves("train_offers", "'leafwise'")},
scores AS (
    SELECT tree_no, request_id, variant_no,
           sum(leaf_value) OVER (PARTITION BY request_id, variant_no ORDER BY tree_no) AS score
    FROM leaves
),
curve AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tree_no) AS step FROM ({_build_mean_ndcg_sql("tree_no")})
),
replay AS (
    SELECT step, step AS best, mean_ndcg AS top FROM curve WHERE step = 1
    UNION ALL
    SELECT c.step, if(mean_ndcg > top + 1e-9, c.step, best),
           if(mean_ndcg > top + 1e-9, mean_ndcg, top)
    FROM replay r JOIN curve c ON c.step = r.step + 1 WHERE r.step - best < 50
)
SELECT tree_no, mean_ndcg, step = (SELECT max(best) FROM replay) AS is_best,
       step = (SELECT max(step) FROM replay) AS is_stop
FROM curve
"""
