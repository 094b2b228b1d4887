"""DuckDB SQL equivalents of the evaluation plans."""

from shortlist.plans.shared_sql import LABELLED_OFFERS, finite, ndcg, place, union_all

_SCORED_OFFERS_CTE = f"""
scored AS (
    SELECT model_name, o.*, {finite("score")} AS score
    FROM (SELECT DISTINCT model_name, request_id FROM holdout_scores)
    JOIN {LABELLED_OFFERS} o USING (request_id)
    LEFT JOIN (SELECT DISTINCT * FROM holdout_scores) USING (model_name, request_id, variant_no)
)"""

REQUEST_METRICS_CTES = f"""
{_SCORED_OFFERS_CTE},
placed AS (SELECT *, {place("model_name, request_id")} AS place FROM scored),
evaluated AS (
    SELECT model_name, request_id, count(*) AS offers, sum(deal)::BIGINT AS deals,
           min(place) FILTER (deal = 1) AS first_deal_place, {ndcg()} AS ndcg,
           first(variant_no ORDER BY place) AS top_variant,
           first(channel ORDER BY variant_no) AS channel,
           first(risk_level_map ORDER BY variant_no) AS risk_level_map,
           min(request_received)::DATE AS request_day
    FROM placed GROUP BY model_name, request_id
)"""

NDCG_PER_REQUEST = f"""
WITH {REQUEST_METRICS_CTES}
SELECT model_name, request_id, offers, deals, first_deal_place, ndcg FROM evaluated
"""

MEAN_NDCG_BY_MODEL = f"""
WITH {REQUEST_METRICS_CTES},
at_cutoffs AS (
    SELECT model_name, k, {ndcg("k")} AS ndcg
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS k FROM placed) GROUP BY model_name, request_id, k
)
SELECT model_name, k, count(ndcg) AS requests, count(*) - count(ndcg) AS skipped_requests,
       avg(ndcg) AS mean_ndcg
FROM at_cutoffs GROUP BY model_name, k
"""

NDCG_BY_SEGMENT = f"""
WITH {REQUEST_METRICS_CTES},
segments AS (
    SELECT model_name, ndcg, unnest(['channel', 'risk_level_map', 'size']) AS segment_kind,
           unnest([channel, risk_level_map,
                   CASE WHEN offers > 20 THEN '21+' WHEN offers > 5 THEN '6-20'
                        WHEN offers > 1 THEN '2-5' ELSE '1' END]) AS segment
    FROM evaluated WHERE deals > 0
)
SELECT model_name, segment_kind, segment, count(*) AS requests, avg(ndcg) AS mean_ndcg
FROM segments GROUP BY ALL
"""

COMPARE_MODELS = f"""
WITH {REQUEST_METRICS_CTES}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS requests,
       count(*) FILTER (a.ndcg - b.ndcg > 1e-9) AS a_wins,
       count(*) FILTER (b.ndcg - a.ndcg > 1e-9) AS b_wins, requests - a_wins - b_wins AS draws,
       count(*) FILTER (a.top_variant = b.top_variant) AS same_top,
       avg(a.ndcg - b.ndcg) AS mean_gain
FROM evaluated a JOIN evaluated b ON a.request_id = b.request_id AND a.model_name < b.model_name
WHERE a.deals > 0
GROUP BY model_a, model_b
"""

_BASELINE_RULES = {
    "lowest_rate": "-rate",
    "lowest_ncl": "-ncl",
    "highest_limit": "offer_limit",
    "highest_eva": "eva",
    "closest_term": "-abs(term::BIGINT - req_term)",
    "as_shown": "-(variant_no::BIGINT)",
}

RULE_BASELINE_NDCG = union_all(f"""
    SELECT '{name}' AS rule_name, count(ndcg) AS requests, avg(ndcg) AS mean_ndcg,
           avg(hit) FILTER (ndcg IS NOT NULL) AS top_hit_share
    FROM (
        SELECT {ndcg()} AS ndcg, first(deal ORDER BY place) AS hit
        FROM (SELECT *, {place("request_id", finite(score))} AS place FROM {LABELLED_OFFERS})
        GROUP BY request_id
    )""" for name, score in _BASELINE_RULES.items())

BLEND_WEIGHT_SEARCH = f"""
WITH {_SCORED_OFFERS_CTE},
offers AS (
    SELECT request_id, variant_no, deal,
           coalesce(max(score) FILTER (model_name = 'prior_a'), 0) AS a,
           coalesce(max(score) FILTER (model_name = 'prior_b'), 0) AS b,
           coalesce(max(score) FILTER (model_name = 'prior_c'), 0) AS c
    FROM scored GROUP BY ALL
),
grid AS (
    SELECT i::INT AS tenths_a, j::INT AS tenths_b, (10 - i - j)::INT AS tenths_c
    FROM range(11) x(i), range(11) y(j) WHERE i + j <= 10
),
blends AS (
    SELECT *, round(tenths_a / 10 * a + tenths_b / 10 * b + tenths_c / 10 * c, 9) AS score
    FROM offers, grid
),
evaluated AS (
    SELECT tenths_a, tenths_b, tenths_c, {ndcg()} AS ndcg
    FROM (SELECT *, {place("tenths_a, tenths_b, request_id")} AS place FROM blends)
    GROUP BY tenths_a, tenths_b, tenths_c, request_id
),
means AS (
    SELECT tenths_a, tenths_b, tenths_c, count(ndcg) AS requests, avg(ndcg) AS mean_ndcg
    FROM evaluated GROUP BY ALL
)
SELECT *, 1 = row_number() OVER (
    ORDER BY mean_ndcg >= (SELECT max(mean_ndcg) FROM means) - 1e-9 DESC,
             tenths_a DESC, tenths_b DESC) AS is_best
FROM means
"""

RANKING_GRADIENTS = f"""
WITH {_SCORED_OFFERS_CTE},
placed AS (
    SELECT request_id, variant_no, deal, coalesce(score, 0) AS s,
           {place("request_id", "coalesce(score, 0)")} AS place,
           sum(deal) OVER (PARTITION BY request_id) AS deals
    FROM scored WHERE model_name = 'prior_a'
),
ideals AS (
    SELECT request_id, sum(1 / log2(place + 1)) AS ideal
    FROM placed WHERE place <= deals GROUP BY request_id
),
pairs AS (
    SELECT request_id, unnest([i.variant_no, j.variant_no]) AS variant_no, unnest([-1, 1]) AS sign,
           1 / (1 + exp(least(i.s - j.s, 700))) AS p,
           abs(1 / log2(i.place + 1) - 1 / log2(j.place + 1)) / ideal AS w
    FROM placed i JOIN placed j USING (request_id) JOIN ideals USING (request_id)
    WHERE i.deal > j.deal
)
SELECT request_id, variant_no, place::INT AS place, coalesce(sum(sign * p * w), 0) AS gradient,
       coalesce(sum(p * (1 - p) * w), 0) AS hessian
FROM placed LEFT JOIN pairs USING (request_id, variant_no)
GROUP BY ALL
"""
