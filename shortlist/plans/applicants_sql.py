"""DuckDB SQL reference implementations of the applicant plans."""

from shortlist.plans.exploration_sql import build_profile_sql
from shortlist.plans.shared_sql import CURRENT_SNAPSHOTS, LABELLED_OFFERS
from shortlist.schema import APPLICANT_FEATURES

EXPLORE_APPLICANTS = f"""
SELECT name_cols, dtypes, isna, n_unique,
       (count(*) OVER (PARTITION BY dtypes))::INT AS columns_of_type, dtypes = 'double' AS is_float
FROM {build_profile_sql(APPLICANT_FEATURES)}
"""

UPSELL_FLAGGED_APPLICANTS = (
    "SELECT * FROM applicant_features WHERE profuct_upsell_flag IS NOT NULL"
)

DROP_UNINFORMATIVE_COLUMNS = f"""
SELECT name_cols, n_unique, top_share,
       CASE WHEN name_cols IN ('app_id', 'date_part', 'loaded_at') THEN 'key'
            WHEN n_unique = 0 THEN 'drop_empty'
            WHEN dtypes = 'date' THEN 'drop_date' ELSE 'keep' END AS verdict
FROM {build_profile_sql(APPLICANT_FEATURES)}
"""

ENRICH_OFFERS = f"""
SELECT request_id, variant_no, is_deal, s.*
FROM train_offers o JOIN {CURRENT_SNAPSHOTS} s ON o.app_id = s.app_id AND o.date_part = s.date_part
"""

ENRICHMENT_COVERAGE = f"""
WITH requests AS (
    SELECT date_trunc('month', min(o.date_part))::DATE AS month_start, count(*) AS n,
           count(*) FILTER (s.app_id IS NULL) AS lost,
           count(*) FILTER (s.app_id IS NULL AND deal = 1) AS lost_deals
    FROM {LABELLED_OFFERS} o LEFT JOIN {CURRENT_SNAPSHOTS} s
        ON o.app_id = s.app_id AND o.date_part = s.date_part
    GROUP BY request_id
)
SELECT month_start, sum(n)::BIGINT AS offers, count(*) AS requests,
       sum(lost)::BIGINT AS offers_lost, sum(lost_deals)::BIGINT AS deals_lost,
       count(*) FILTER (lost = n) AS requests_lost,
       count(*) FILTER (lost > 0 AND lost < n) AS requests_cut
FROM requests GROUP BY month_start
"""
