"""Feature engineering for loan offers: request fit, within-application and calendar features.

The ``*_features`` functions return named expressions so that callers can select a single feature
group; :func:`prepare_offers` adds all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exists
from pyspark.sql.types import BooleanType, NumericType, StringType

from shortlist.functions.dates import calendar_parts
from shortlist.functions.numeric import column_named, finite, log_millions, safe_divide
from shortlist.operators.comparison import Measure, with_group_statistics
from shortlist.schema import AMOUNTS, IDENTIFIERS, LABEL

# Added to denominators that are often zero.
EPSILON = 1e-4

RATE = Measure("rate", "rate", lowest_is_best=True)
LIMIT = Measure("limit", "offer_limit", lowest_is_best=False)
TERM = Measure("term", "term", lowest_is_best=False)
EVA = Measure("eva", "eva", lowest_is_best=False)
NCL = Measure("ncl", "ncl", lowest_is_best=True)
VARIANT = Measure("variant", "variant_no", lowest_is_best=True)

RANKED_MEASURES = (RATE, LIMIT, TERM, EVA, NCL, VARIANT)
CENTRED_MEASURES = (RATE, LIMIT, TERM, EVA, NCL)
GAP_MEASURES = (RATE, LIMIT, EVA, NCL)
MAIN_MEASURES = (RATE, LIMIT, EVA)

NOT_FEATURES = (*IDENTIFIERS, "date_part", "request_received", LABEL)


def prepare_offers(offers: DataFrame) -> DataFrame:
    """Log-transform the amounts and add all 44 derived features, keeping duplicate rows.

    Prepare the training and test sets separately, so that statistics do not leak between them
    when an application appears in both.
    """
    return with_derived_features(rescale_inputs(offers))


def with_derived_features(rescaled_df: DataFrame) -> DataFrame:
    """Add all 44 derived features to offers whose amounts are already log-transformed."""
    # Add row-level features last to keep them out of the shuffle and sorts.
    return with_application_features(rescaled_df).withColumns(_offer_features())


def with_offer_features(offers: DataFrame) -> DataFrame:
    """Log-transform the amounts and add the 15 row-level features."""
    return rescale_inputs(offers).withColumns(_offer_features())


def get_model_feature_names(prepared_df: DataFrame) -> list[str]:
    """Return numeric, boolean and string column names, excluding ID, time and label columns."""
    return [
        field.name
        for field in prepared_df.schema
        if field.name not in NOT_FEATURES
        and isinstance(field.dataType, (NumericType, BooleanType, StringType))
    ]


def rescale_inputs(offers: DataFrame) -> DataFrame:
    """Log-transform the amounts and convert other float and decimal features to finite doubles."""
    double_columns = {
        name: (
            finite(name)
            if dtype in ("float", "double")
            else column_named(name).cast("double")
        )
        for name, dtype in offers.dtypes
        if dtype.startswith(("float", "double", "decimal"))
        and name not in (*NOT_FEATURES, *AMOUNTS)
    }
    return offers.withColumns(
        double_columns | {name: log_millions(name) for name in AMOUNTS}
    )


def with_application_features(rescaled_df: DataFrame) -> DataFrame:
    """Add or recompute the 29 features that depend on other offers in the same application."""
    features = (
        rank_features() | gap_features() | spread_features() | percentile_features()
    )
    input_df = rescaled_df.drop(*features)
    stats_df = with_application_statistics(input_df, RANKED_MEASURES)
    return stats_df.select(*map(column_named, input_df.columns), *named(features))


def with_application_statistics(
    rescaled_df: DataFrame, measures: Sequence[Measure], *, ranked: bool = True
) -> DataFrame:
    """Add the per-application statistics that the comparison features depend on."""
    counts = {"_offers": count("offer_id")}
    return with_group_statistics(
        rescaled_df, "app_id", measures, ranked=ranked, counts=counts
    )


def named(features: dict[str, Column]) -> list[Column]:
    """Alias each expression with its feature name, for use in ``select``."""
    return [expression.alias(name) for name, expression in features.items()]


def request_fit_features() -> dict[str, Column]:
    """Return offered vs. requested amount and term, and limit and EVA ratios to rate and loss."""
    limit_diff = LIMIT.value - col("req_loan_amount")
    term_diff = TERM.value.cast("bigint") - col("req_term").cast("bigint")
    rate = RATE.value + EPSILON
    loss = NCL.value + EPSILON
    return {
        "limit_to_req": safe_divide(LIMIT.value, col("req_loan_amount") + 1.0),
        "term_to_req": safe_divide(TERM.value, col("req_term") + 1.0),
        "limit_diff": limit_diff,
        "term_diff": term_diff,
        "abs_limit_diff": F.abs(limit_diff),
        "abs_term_diff": F.abs(term_diff),
        **{f"{m.name}_per_rate": safe_divide(m.value, rate) for m in (LIMIT, EVA)},
        **{f"{m.name}_to_ncl": safe_divide(m.value, loss) for m in (EVA, LIMIT)},
    }


def rank_features() -> dict[str, Column]:
    """Return the application's offer count, per-measure dense ranks and a first-variant flag."""
    # The lambda excludes the feature projection from whole-stage code generation. Fusing it with
    # its input produces a method too large for the JVM to compile, which runs about 20% slower.
    is_first = exists(array(VARIANT.dense_rank), lambda rank: rank.eqNullSafe(1))
    return {
        "offers_cnt_per_app": col("_offers"),
        **{f"{m.name}_rank_in_app": m.dense_rank for m in RANKED_MEASURES},
        "is_first_variant": is_first.cast("int"),
    }


def gap_features() -> dict[str, Column]:
    """Return absolute differences from, and ratios to, the application's best values.

    Some differences appear under two names because saved models depend on both.
    """
    gaps = {m: F.abs(m.value - m.best) for m in GAP_MEASURES}
    ratios = {
        f"{m.name}_ratio_to_{'min' if m.lowest_is_best else 'max'}": safe_divide(
            m.value, m.best + EPSILON
        )
        for m in (LIMIT, RATE, EVA)
    }
    return {
        **{f"{m.name}_diff_from_best": gap for m, gap in gaps.items()},
        **{f"delta_{m.name}_to_best": gaps[m] for m in MAIN_MEASURES},
        **ratios,
    }


def spread_features() -> dict[str, Column]:
    """Return differences from the application's means and within-application z-scores."""
    centred = {m: m.centred for m in CENTRED_MEASURES}
    zscores = {m: safe_divide(centred[m], m.deviation + EPSILON) for m in MAIN_MEASURES}
    return {
        **{f"delta_{m.name}_vs_app_mean": delta for m, delta in centred.items()},
        **{f"{m.name}_zscore_in_app": zscore for m, zscore in zscores.items()},
    }


def percentile_features() -> dict[str, Column]:
    """Return the offer's percentile ranks within its application; lower is better."""
    return {f"{m.name}_pct_in_app": m.percentile for m in MAIN_MEASURES}


def _offer_features() -> dict[str, Column]:
    return request_fit_features() | calendar_parts(col("date_part"))
