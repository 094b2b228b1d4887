"""DuckDB SQL equivalents of the split plans that involve no random sampling."""

REQUEST_SIZES = """
WITH sizes AS (
    SELECT 'train' AS dataset, count(*) AS group_size FROM train_offers GROUP BY request_id
    UNION ALL
    SELECT 'test', count(*) FROM test_offers GROUP BY request_id
)
SELECT DISTINCT dataset, group_size, count(*) OVER (PARTITION BY dataset, group_size) AS requests,
       cume_dist() OVER (PARTITION BY dataset ORDER BY group_size) AS share_up_to
FROM sizes
"""

HELD_OUT_OFFERS = """
SELECT * FROM train_offers WHERE request_id IN (SELECT request_id FROM holdout_scores)
"""
