"""DuckDB SQL reference implementations of the encoding plans."""

from shortlist.schema import CATEGORIES

_DICTIONARIES = ", ".join(
    f"coalesce(list_sort(list_distinct(list({name}))), []) AS {name}_values"
    for name in CATEGORIES
)
_CODES = ", ".join(
    f"list_position({name}_values, {name})::INT - 1 AS {name}_code"
    for name in CATEGORIES
)

CATEGORY_CODES = f"""
SELECT request_id, variant_no, {_CODES}
FROM test_offers, (SELECT {_DICTIONARIES} FROM train_offers)
"""

ONE_HOT_CODES = f"""
SELECT request_id, variant_no,
       [coalesce(v = channel, false)::INT FOR v IN channel_values] AS channel_hot,
       [coalesce(v = offer_type, false)::INT FOR v IN offer_type_values] AS offer_type_hot
FROM test_offers, (SELECT {_DICTIONARIES} FROM train_offers)
"""

ORDINAL_CODES = """
SELECT request_id, variant_no,
       list_position(['none', 'light', 'standard', 'full'], verif_compl) - 1 AS verif_compl_code,
       list_position(['minimal', 'low', 'medium', 'high', 'severe'], risk_level_map) - 1
           AS risk_level_map_code,
       list_position(['N', 'Y'], verif_need) - 1 AS verif_need_code,
       list_position(['N', 'Y'], need_2ndfl) - 1 AS need_2ndfl_code,
       (list_count([verif_compl, risk_level_map, verif_need, need_2ndfl])
        - list_count([verif_compl_code, risk_level_map_code, verif_need_code, need_2ndfl_code])
       )::INT AS unlisted
FROM train_offers
"""
