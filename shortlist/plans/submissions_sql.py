"""DuckDB SQL equivalents of the submission plans."""

from shortlist.plans.shared_sql import CURRENT_SCORES, place

_DISTINCT_MODELS = "(SELECT DISTINCT model_name FROM submission_scores)"

EXPORT_SUBMISSIONS = f"""
SELECT model_name, request_id, variant_no, score
FROM (FROM {_DISTINCT_MODELS}, test_offers)
LEFT JOIN {CURRENT_SCORES} USING (model_name, request_id, variant_no)
"""

CHECK_SUBMISSION_COVERAGE = f"""
WITH offers AS (SELECT DISTINCT request_id, variant_no, true AS known FROM test_offers),
versions AS (
    SELECT model_name, request_id, variant_no, count(*) AS n, count(DISTINCT exported_at) AS exports
    FROM submission_scores GROUP BY ALL
),
counts AS (
    SELECT model_name, count(*) FILTER (known AND score IS NOT NULL) AS scored,
           count(*) FILTER (known AND score IS NULL) AS unusable,
           (SELECT count(*) FROM offers) - count(known) AS unscored,
           count(*) - count(known) AS unknown_offers, count(*) FILTER (exports > 1) AS rescored,
           sum(n - exports)::BIGINT AS repeated_rows
    FROM {CURRENT_SCORES} JOIN versions USING (model_name, request_id, variant_no)
    LEFT JOIN offers USING (request_id, variant_no)
    GROUP BY model_name
)
SELECT *, unusable + unscored + unknown_offers = 0 AS is_complete FROM counts
"""

BLEND_SUBMISSIONS = f"""
SELECT request_id, variant_no, count(s.score)::INT AS usable_models,
       if(usable_models = 3, sum(weight * s.score), NULL) AS score
FROM {CURRENT_SCORES} s
JOIN (VALUES ('prior_a', 0.5), ('prior_b', 0.3), ('prior_c', 0.2)) w(model_name, weight)
    USING (model_name)
GROUP BY request_id, variant_no
"""

TOP_OFFERS_PER_REQUEST = f"""
SELECT model_name, request_id, {place("model_name, request_id")}::INT AS place,
       variant_no, score, offer_limit, term, rate
FROM (SELECT DISTINCT * FROM {_DISTINCT_MODELS}, test_offers)
LEFT JOIN {CURRENT_SCORES} USING (model_name, request_id, variant_no)
QUALIFY place <= 5
"""
