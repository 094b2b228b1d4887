"""DuckDB SQL equivalents of the feature plans."""

from __future__ import annotations

from shortlist.plans.shared_sql import finite, logged, safe_divide, union_all

# Measure name -> (column, sort direction that puts the best value first).
_MEASURES = {
    "rate": ("rate", "ASC"),
    "limit": ("offer_limit", "DESC"),
    "term": ("term", "DESC"),
    "eva": ("eva", "DESC"),
    "ncl": ("ncl", "ASC"),
    "variant": ("variant_no", "ASC"),
}


def _build_window_expressions(template: str, *measure_names: str) -> dict[str, str]:
    """Render the SQL template for each measure, yielding NULL if it or ``app_id`` is NULL."""
    expressions = {}
    for name in measure_names:
        column, direction = _MEASURES[name]
        app_window = "OVER (PARTITION BY app_id)"
        expr = template.format(
            x=column,
            whole=app_window,
            best=f"{'min' if direction == 'ASC' else 'max'}({column}) {app_window}",
            ordered=f"OVER (PARTITION BY app_id ORDER BY {column} {direction} NULLS LAST)",
        )
        expressions[name] = (
            f"CASE WHEN app_id IS NOT NULL AND {column} IS NOT NULL THEN {expr} END"
        )
    return expressions


def _named(pattern: str, expressions: dict[str, str]) -> dict[str, str]:
    return {
        pattern.format(name): expression for name, expression in expressions.items()
    }


def _format_select_list(features: dict[str, str]) -> str:
    return ",\n".join(
        f'{expression} AS "{name}"' for name, expression in features.items()
    )


def build_rescaled_offers_sql(table: str) -> str:
    """Build a subquery that log-scales the amounts and replaces non-finite doubles with NULL."""
    columns = {name: logged(name) for name in ("offer_limit", "req_loan_amount")}
    columns |= {name: finite(name) for name in ("rate", "eva", "eva_perc", "ncl")}
    return f"(SELECT * REPLACE ({_format_select_list(columns)}) FROM {table})"


_REQUEST_FIT_FEATURES = {
    "limit_to_req": safe_divide("offer_limit", "req_loan_amount + 1"),
    "term_to_req": safe_divide("term", "req_term::DOUBLE + 1"),
    "limit_diff": "offer_limit - req_loan_amount",
    "term_diff": "term::BIGINT - req_term",
    "abs_limit_diff": "abs(offer_limit - req_loan_amount)",
    "abs_term_diff": "abs(term::BIGINT - req_term)",
    "limit_per_rate": safe_divide("offer_limit", "rate + 1e-4"),
    "eva_per_rate": safe_divide("eva", "rate + 1e-4"),
    "eva_to_ncl": safe_divide("eva", "ncl + 1e-4"),
    "limit_to_ncl": safe_divide("offer_limit", "ncl + 1e-4"),
}

_CALENDAR_EXPRESSIONS = {
    "day": "day(date_part)::INT",
    "weekday": "(isodow(date_part) - 1)::INT",
    "week": "week(date_part)::INT",
    "is_month_start": "(day(date_part) = 1)::INT",
    "is_month_end": "(day(date_part + 1) = 1)::INT",
}

_DENSE_RANKS = _build_window_expressions("dense_rank() {ordered}", *_MEASURES)
_RANK_FEATURES = {
    "offers_cnt_per_app": "if(app_id IS NULL, NULL, count(offer_id) OVER (PARTITION BY app_id))",
    **_named("{}_rank_in_app", _DENSE_RANKS),
    "is_first_variant": f"coalesce({_DENSE_RANKS['variant']} = 1, false)::INT",
}

_RATIO_TO_BEST = _build_window_expressions(
    safe_divide("{x}", "{best} + 1e-4"), "limit", "rate", "eva"
)
_GAP_TEMPLATE = "abs({x} - {best})"
_GAP_FEATURES = {
    **_named(
        "{}_diff_from_best",
        _build_window_expressions(_GAP_TEMPLATE, "rate", "limit", "eva", "ncl"),
    ),
    **_named(
        "delta_{}_to_best",
        _build_window_expressions(_GAP_TEMPLATE, "rate", "limit", "eva"),
    ),
    "limit_ratio_to_max": _RATIO_TO_BEST["limit"],
    "rate_ratio_to_min": _RATIO_TO_BEST["rate"],
    "eva_ratio_to_max": _RATIO_TO_BEST["eva"],
}

_CENTRED_TEMPLATE = "if(min({x}) {whole} = max({x}) {whole}, 0, {x} - avg({x}) {whole})"
_ZSCORE_TEMPLATE = safe_divide(_CENTRED_TEMPLATE, "stddev_samp({x}) {whole} + 1e-4")
_ZSCORE_FEATURES = {
    **_named(
        "delta_{}_vs_app_mean",
        _build_window_expressions(
            _CENTRED_TEMPLATE, "rate", "limit", "term", "eva", "ncl"
        ),
    ),
    **_named(
        "{}_zscore_in_app",
        _build_window_expressions(_ZSCORE_TEMPLATE, "rate", "limit", "eva"),
    ),
}

_PERCENTILE_TEMPLATE = "(rank() {ordered} + (count(*) OVER (PARTITION BY app_id, {x}) - 1) / 2) / count({x}) {whole}"
_PERCENTILE_FEATURES = _named(
    "{}_pct_in_app",
    _build_window_expressions(_PERCENTILE_TEMPLATE, "rate", "limit", "eva"),
)


def build_prepared_offers_sql(table: str) -> str:
    """Build a subquery that adds all derived features to an offer table."""
    features = (
        _RANK_FEATURES
        | _GAP_FEATURES
        | _ZSCORE_FEATURES
        | _PERCENTILE_FEATURES
        | _REQUEST_FIT_FEATURES
        | _CALENDAR_EXPRESSIONS
    )
    return f"(SELECT *, {_format_select_list(features)} FROM {build_rescaled_offers_sql(table)})"


def _build_application_features_sql(features: dict[str, str]) -> str:
    return f"SELECT request_id, variant_no, app_id, {_format_select_list(features)} FROM {_RESCALED_TRAIN_OFFERS}"


_RESCALED_TRAIN_OFFERS = build_rescaled_offers_sql("train_offers")

PREPARED_OFFERS = f"""
SELECT request_id, is_deal,
       * EXCLUDE (app_id, request_id, offer_id, date_part, request_received, is_deal)
FROM {build_prepared_offers_sql("train_offers")}
"""

OFFER_REQUEST_FIT = f"""
SELECT request_id, variant_no, offer_limit AS log_limit, req_loan_amount AS log_requested,
       {_format_select_list(_REQUEST_FIT_FEATURES)}
FROM {_RESCALED_TRAIN_OFFERS}
"""

CALENDAR_FEATURES = f"""
SELECT request_id, variant_no, date_part, {_format_select_list(_CALENDAR_EXPRESSIONS)} FROM train_offers
"""

APPLICATION_RANKS = _build_application_features_sql(_RANK_FEATURES)
APPLICATION_GAPS_TO_BEST = _build_application_features_sql(_GAP_FEATURES)
APPLICATION_ZSCORES = _build_application_features_sql(_ZSCORE_FEATURES)
APPLICATION_PERCENTILES = _build_application_features_sql(_PERCENTILE_FEATURES)

PREPARED_FEATURE_PROFILE = f"""
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (request_id, is_deal, channel, offer_type, risk_level_map,
                              verif_compl, verif_need, need_2ndfl))::DOUBLE
    FROM ({PREPARED_OFFERS})
)
SELECT feature, count(*) - count(x) AS isna, min(x) AS min_value, max(x) AS max_value,
       favg(x) AS mean_value, stddev_samp(x) AS std_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
GROUP BY feature
"""

_RANKED_ROWS = union_all(
    f"SELECT '{_MEASURES[name][0]}' AS measure_name, is_deal, {rank} AS own_rank FROM {_RESCALED_TRAIN_OFFERS}"
    for name, rank in _DENSE_RANKS.items()
)

DEAL_RATE_BY_RANK = f"""
SELECT measure_name, least(coalesce(own_rank, 0), 11)::INT AS rank_band, count(*) AS offers,
       count(*) FILTER (is_deal = 1) AS deals, deals / offers AS deal_rate
FROM ({_RANKED_ROWS})
GROUP BY measure_name, rank_band
"""

REFRESH_APPLICATION_FEATURES = f"""
SELECT request_id, variant_no, app_id,
       CASE WHEN date_part >= DATE '2025-01-01' THEN 'inserted'
            WHEN app_id IN (SELECT app_id FROM train_offers WHERE date_part >= DATE '2025-01-01')
            THEN 'refreshed' ELSE 'kept' END AS change_kind,
       offers_cnt_per_app, rate_rank_in_app, rate_diff_from_best, delta_rate_vs_app_mean
FROM {build_prepared_offers_sql("train_offers")}
"""
