"""Select the latest model scores, join them to offers and blend them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
)

from shortlist.functions.numeric import finite
from shortlist.operators.skew import HotKeys
from shortlist.schema import OFFER_KEY, SCORE_KEY

MAX_MODELS = 10_000


def get_model_names(scores: DataFrame) -> list[str]:
    """Return the sorted distinct model names. Raise if there are more than ``MAX_MODELS``."""
    rows = (
        scores.select("model_name")
        .distinct()
        .orderBy("model_name")
        .head(MAX_MODELS + 1)
    )
    if len(rows) > MAX_MODELS:
        raise ValueError(f"The score table names more than {MAX_MODELS} models")
    return [row.model_name for row in rows]


def get_latest_scores(exports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest exported score per model and offer, plus any ``extra_aggs``.

    A non-finite latest score becomes null; there is no fallback to an older export.
    """
    latest_score = finite(max_by("score", "exported_at"))
    return exports.groupBy(*SCORE_KEY).agg(latest_score.alias("score"), *extra_aggs)


def group_scores_by_offer(latest_scores: DataFrame) -> DataFrame:
    """Return one row per offer, with a ``models`` map from model name to its non-key columns."""
    details = struct(*[name for name in latest_scores.columns if name not in SCORE_KEY])
    entries = collect_list(struct("model_name", details))
    return latest_scores.groupBy(*OFFER_KEY).agg(
        map_from_entries(entries).alias("models")
    )


def explode_models(offers: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Explode :func:`group_scores_by_offer` output to a row per model, with its entry in ``own``."""
    return (
        offers.withColumn(
            "model_name", explode(lit(list(model_names)).cast("array<string>"))
        )
        .withColumn("own", try_element_at("models", "model_name"))
        .drop("models")
    )


def with_latest_scores(
    offers: DataFrame,
    exports: DataFrame,
    model_names: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each offer row once per model, with that model's latest ``score`` or null.

    Uses a single join regardless of the number of models. Pass the hot offer keys as
    ``hot_keys`` unless the offers are already deduplicated.
    """
    hot_keys = hot_keys or HotKeys(tuple(OFFER_KEY))
    joined = hot_keys.join(
        offers, group_scores_by_offer(get_latest_scores(exports)), "left"
    )
    return (
        explode_models(joined, model_names)
        .withColumn("score", col("own.score"))
        .drop("own")
    )


def resolve_blend_weights(
    models: Sequence[str], weights: Sequence[float] | None
) -> dict[str, float]:
    """Map models to weights, equal by default. An omitted last weight is 1 minus the others."""
    if not models or len(set(models)) < len(models):
        raise ValueError(
            f"Name at least one model, and each only once, not {list(models)}"
        )
    weights = [1 / len(models)] * len(models) if weights is None else list(weights)
    if len(weights) == len(models) - 1:
        weights.append(round(1 - math.fsum(weights), 15))
    if len(weights) != len(models) or not all(map(math.isfinite, weights)):
        raise ValueError(
            f"{len(models)} models need {len(models)} or {len(models) - 1} finite weights"
        )
    return dict(zip(models, weights))


def blend_scores(scores: Mapping[str, Column], weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the raw scores, or null if any of them is null."""
    return reduce(add, (weight * scores[model] for model, weight in weights.items()))
