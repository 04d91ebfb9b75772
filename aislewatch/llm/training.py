"""Size-limited samples of labelled documents for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.llm.frames import row_key
from aislewatch.workspace import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by hash, returning their ``text`` and 0/1 ``label``.

    Labels other than 0 and 1 are ignored, documents with conflicting labels are dropped, and rows are deduplicated.
    The ``draw`` column is a deterministic hash of the row that serves as a pseudorandom number.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        labelled_docs.select(
            F.xxhash64(row_key()).alias("draw"), "text", "label"
        ).distinct()
    )
    # Multiple texts can share a doc_id, so apply the limit to the joined rows as well.
    hash_cutoff = (
        sample.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sample.filter(F.col("draw") <= F.lit(hash_cutoff))


def collect_feature_matrix(
    sample: DataFrame, features: Column, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute features on the executors and collect the feature matrix and labels in a deterministic order."""
    table = (
        sample.select("draw", features.alias("features"), "label")
        .toArrow()
        .sort_by("draw")
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), n_features), table["label"].to_numpy().astype(
        np.float64
    )
