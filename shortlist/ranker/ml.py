"""``pyspark.ml`` wrappers for feature engineering, the ranker and its evaluation metric.

They work in a ``Pipeline`` alongside other estimators, and in a ``CrossValidator`` whose
``foldCol`` comes from :func:`shortlist.operators.splits.assign_fold`, which splits by request.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol, HasValidationIndicatorCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shortlist.functions.ranking import TOP_K
from shortlist.operators.evaluation import hot_requests, mean_ndcg_at_k
from shortlist.operators.features import get_model_feature_names, prepare_offers
from shortlist.ranker.boosting import fit_ranker
from shortlist.ranker.model import RankerModel
from shortlist.ranker.settings import preset
from shortlist.ranker.training_set import TrainingSet

_MODEL_NAME = "ranker"


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class OfferFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the derived features to raw offers."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return prepare_offers(dataset)


class LambdaRanker(
    Estimator,
    HasPredictionCol,
    HasValidationIndicatorCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits LambdaMART on prepared, labelled offers.

    Requests marked by ``validationIndicatorCol`` are held out for early stopping. If it is not
    set, all boosting rounds are run.
    """

    preset = _make_param(
        "preset", "the settings to start from", TypeConverters.toString
    )
    rounds = _make_param("rounds", "the most trees to fit", TypeConverters.toInt)
    learningRate = _make_param(
        "learningRate", "the size of each step", TypeConverters.toFloat
    )
    maxDepth = _make_param("maxDepth", "the depth of the trees", TypeConverters.toInt)
    ignoredCols = _make_param(
        "ignoredCols", "columns that are no features", TypeConverters.toListString
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(preset="leafwise", ignoredCols=[], predictionCol="score")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> LambdaRankerModel:
        tunable_params = dict(
            rounds=self.rounds, learning_rate=self.learningRate, max_depth=self.maxDepth
        )
        overrides = {
            name: self.getOrDefault(p)
            for name, p in tunable_params.items()
            if self.isSet(p)
        }
        ignored_cols = list(self.getOrDefault(self.ignoredCols))
        holdout_condition = lit(False)
        if self.isSet(self.validationIndicatorCol):
            ignored_cols.append(self.getValidationIndicatorCol())
            holdout_condition = col(self.getValidationIndicatorCol()).eqNullSafe(True)
        else:
            overrides["patience"] = None

        settings = replace(preset(self.getOrDefault(self.preset)), **overrides)
        features = get_model_feature_names(dataset.drop(*ignored_cols))
        with TrainingSet(
            dataset, features, holdout_condition, hot_requests(dataset)
        ) as training_set:
            ranker = fit_ranker(training_set, _MODEL_NAME, settings)
        return self._copyValues(LambdaRankerModel(ranker))


class LambdaRankerModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the raw score of ``ranker`` to prepared offers."""

    def __init__(self, ranker: RankerModel | None = None) -> None:
        super().__init__()
        self._setDefault(predictionCol="score")
        self.ranker = ranker

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.ranker.transform(dataset, self.getPredictionCol())

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.ranker.save(self.sparkSession, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> LambdaRankerModel:
        model = super().load(path)
        model.ranker = RankerModel.load(self.sparkSession, path, _MODEL_NAME)
        return model


class NdcgEvaluator(
    Evaluator, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes mean NDCG@k over requests that have a deal, or NaN if there are none."""

    k = _make_param("k", "the number of places that count", TypeConverters.toInt)

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(k=TOP_K, predictionCol="score")
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        mean_ndcg = mean_ndcg_at_k(
            dataset, self.getOrDefault(self.k), score=self.getPredictionCol()
        )
        return float("nan") if mean_ndcg is None else mean_ndcg
