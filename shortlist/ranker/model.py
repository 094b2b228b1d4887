"""The trained ranker model and its persistence."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shortlist.operators.encoding import CategoricalEncoder
from shortlist.ranker.scoring import ModelError, Node, Scorer, Tree
from shortlist.ranker.settings import BoostingSettings
from shortlist.schema import RANKER_TREES
from shortlist.sources import files
from shortlist.sources.literals import create_local_dataframe
from shortlist.sources.tables import Source

# A model is sent to every executor, so its size is checked before it is loaded.
MAX_NODES = 5_000_000

_TREES = "trees"
_DESCRIPTION = "model.json"


class RoundMetrics(NamedTuple):
    """Mean training and holdout NDCG after a boosting round; ``None`` for a set without deals."""

    fit_ndcg: float | None
    holdout_ndcg: float | None


class FeatureImportance(NamedTuple):
    """A feature's split count and total gain (reduction in training loss)."""

    splits: int
    gain: float


@dataclass(frozen=True)
class RankerModel:
    """A tree ensemble, ordered by boosting round, and its training metadata.

    Attributes:
        dictionaries: The distinct values of each categorical feature in the training set.
        encodings: The encoder applied to prepared offers before scoring.
        history: Mean training and holdout NDCG after every round that was run.
        trained_on: The fingerprint of the training set.
    """

    name: str
    trees: dict[int, Tree]
    features: list[str]
    dictionaries: dict[str, list[str]] = field(default_factory=dict)
    encodings: CategoricalEncoder | None = None
    settings: BoostingSettings | None = None
    history: list[RoundMetrics] = field(default_factory=list)
    importance: dict[str, FeatureImportance] = field(default_factory=dict)
    trained_on: str | None = None

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer holding the flattened trees that are sent to the executors."""
        return Scorer(list(self.trees.values()))

    @property
    def depth(self) -> int:
        """The maximum tree depth, counted in splits from root to leaf."""
        return (
            max(
                node.node_no for tree in self.trees.values() for node in tree
            ).bit_length()
            - 1
        )

    def transform(self, prepared_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a raw score (not a probability) to each prepared offer. Higher is better."""
        if self.encodings is None:
            return prepared_df.withColumn(output_col, self.scorer.score(prepared_df))
        encoded_df = self.encodings.apply(prepared_df.withColumn("_offer", struct("*")))
        return encoded_df.select(
            "_offer.*", self.scorer.score(encoded_df).alias(output_col)
        )

    def first_rounds(self, rounds: int) -> RankerModel:
        """Return a copy of the model truncated to its first ``rounds`` trees."""
        trees = dict(islice(self.trees.items(), rounds))
        return replace(self, trees=trees, importance={}, trained_on=None)

    def save(self, spark: SparkSession, store: str) -> None:
        """Save the model to ``<store>/<name>``, with trees as Parquet and metadata as JSON."""
        if _is_tree_table(store):
            raise ModelError(
                f"{store} is a table of trees; models are saved to a folder"
            )
        tree_rows = [(self.name, tree_no, tree) for tree_no, tree in self.trees.items()]
        metadata = asdict(replace(self, trees={}))
        del metadata["trees"]
        with files.replacing(spark, _get_model_dir(store, self.name)) as staging_path:
            trees_df = create_local_dataframe(spark, tree_rows, RANKER_TREES.schema)
            trees_df.coalesce(1).write.parquet(files.join_path(staging_path, _TREES))
            files.write_json(
                spark, files.join_path(staging_path, _DESCRIPTION), metadata
            )

    @staticmethod
    def is_saved(spark: SparkSession, store: str, name: str) -> bool:
        """Return whether :meth:`save` has completed for the named model."""
        path = files.resolve_readable_path(spark, _get_model_dir(store, name))
        return path is not None and files.exists(
            spark, files.join_path(path, _DESCRIPTION)
        )

    @classmethod
    def load(cls, spark: SparkSession, store: str, name: str) -> RankerModel:
        """Load from a directory of saved models, or a ``.parquet`` tree table without metadata."""
        if _is_tree_table(store):
            return cls.from_table(Source(store).read(spark, RANKER_TREES), name)
        if not cls.is_saved(spark, store, name):
            raise ModelError(f"No model named {name!r} is saved in {store}")
        model_dir = files.resolve_readable_path(spark, _get_model_dir(store, name))
        trees_df = Source(files.join_path(model_dir, _TREES)).read(spark, RANKER_TREES)
        metadata = files.read_json(spark, files.join_path(model_dir, _DESCRIPTION))
        metadata["history"] = [
            RoundMetrics(*metrics) for metrics in metadata["history"]
        ]
        metadata["importance"] = {
            k: FeatureImportance(*v) for k, v in metadata["importance"].items()
        }
        for key, field_type in (
            ("encodings", CategoricalEncoder),
            ("settings", BoostingSettings),
        ):
            metadata[key] = metadata[key] and field_type(**metadata[key])
        return replace(cls.from_table(trees_df, name), **metadata)

    @classmethod
    def from_table(cls, table: DataFrame, name: str) -> RankerModel:
        """Load the named model from a table with one row per tree."""
        model_df = table.filter(col("model_name") == name)
        (size,) = model_df.agg(F.sum(F.size("nodes"))).first()
        if size is None:
            raise ModelError(f"The table of trees holds no model named {name!r}")
        if size > MAX_NODES:
            raise ModelError(
                f"Model {name!r} has {size} nodes; at most {MAX_NODES} can be loaded"
            )
        rows = (
            model_df.select("tree_no", "nodes").toArrow().sort_by("tree_no").to_pylist()
        )
        trees = {
            row["tree_no"]: [Node(**node) for node in row["nodes"]] for row in rows
        }
        used_features = {node.feature for tree in trees.values() for node in tree} - {
            None
        }
        return cls(name, trees, sorted(used_features))


def _is_tree_table(store: str) -> bool:
    return store.rstrip("/").endswith(".parquet")


def _get_model_dir(store: str, name: str) -> str:
    return files.join_path(store, files.sanitize_name(name))
