"""Score document toxicity with a neural network trained on a size-limited labelled sample."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from shortlist.functions.numeric import column_named
from shortlist.llm.columns import sliced_text_udf, text_or_empty
from shortlist.llm.toxicity_network import ToxicityNetwork

THRESHOLD = 0.5

# Per-class size limits for the training sample.
MAX_CLASS_ROWS = 2_000
MAX_CLASS_BYTES = 6 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Falls back to ``prior`` if the sample is missing a class."""

    prior: float
    network: ToxicityNetwork | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_class_rows: int = MAX_CLASS_ROWS,
        max_class_bytes: int = MAX_CLASS_BYTES,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        seed: int = 42,
    ) -> ToxicityModel:
        """Train on documents joined to ``labels`` on ``key``, ignoring labels other than 0 and 1.

        Each class is sampled by key hash, up to ``max_class_rows`` texts and ``max_class_bytes``
        in total. Texts are deduplicated and treated as toxic if any duplicate is labelled toxic.
        The text is the network's only input.
        """
        labels_df = labels.select(
            column_named(key).alias("key"),
            column_named(label).try_cast("int").alias("toxic"),
        )
        labels_df = labels_df.filter(
            isnotnull("key") & col("toxic").isin(0, 1)
        ).distinct()
        num_toxic, num_labels = labels_df.agg(
            count_if(col("toxic") == 1), count("*")
        ).first()
        prior = (num_toxic + 0.1) / (num_labels + 1)

        key_hash = xxhash64(lit(seed), "key")
        class_samples = [
            labels_df.filter(f"toxic = {c}").orderBy(key_hash).limit(max_class_rows)
            for c in (0, 1)
        ]
        texts_df = documents.select(
            column_named(key).alias("key"),
            make_valid_utf8(text_or_empty(text)).alias("text"),
        )
        labelled_df = texts_df.join(broadcast(DataFrame.union(*class_samples)), "key")
        sample = _sample_per_class(labelled_df, max_class_rows, max_class_bytes)
        targets = sample["toxic"].to_numpy()
        if len(set(targets)) < 2:
            return cls(prior)
        return cls(
            prior,
            ToxicityNetwork.fit(sample["text"].combine_chunks(), targets, prior, seed),
        )

    def score(self, text: str = "text") -> Column:
        """Return the maximum toxicity probability (0 to 1) across all windows of the text.

        Null text is treated as empty, and identical texts get the same score.
        """
        if self.network is None:
            return lit(self.prior)
        # Round because float32 sums vary slightly with a window's position in its batch.
        return F.round(sliced_text_udf(self.network.score, text, "double", 2**21), 5)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD, *, text: str = "text"
    ) -> DataFrame:
        """Return the rows with a toxicity score below ``threshold``."""
        return documents.filter(self.score(text) < threshold)


def _sample_per_class(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct texts up to the per-class limits, skipping any over ``max_bytes // 4``."""
    text_bytes = octet_length("text")
    class_window = Window.partitionBy("toxic").orderBy("draw")
    return (
        labelled_df.filter(text_bytes <= max_bytes // 4)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text"))
        .withColumn("place", row_number().over(class_window))
        .filter(col("place") <= max_rows)
        .withColumn("filled", F.sum(text_bytes).over(class_window))
        .filter(col("filled") <= max_bytes)
        .toArrow()
        .sort_by("draw")
    )
