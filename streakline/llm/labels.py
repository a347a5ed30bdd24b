"""Sample and featurize labelled training examples for the classifiers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.llm.arrays import RaggedArray, SparseRows, slice_batches_by_text_size

_EXAMPLE_SCHEMA = "order long, label boolean, features array<int>, values array<float>"


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of its ``doc_id`` string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample the documents for up to ``max_examples`` labelled ids and add a boolean ``label``.

    Ids are sampled by hash for reproducibility, and the result is deduplicated. Rows of ``labels``
    with a null id or label are ignored, and conflicting labels resolve to positive. The sampled ids
    are broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()


def collect_examples(
    sample_df: DataFrame, featurize: Callable[[pa.RecordBatch], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels for the output of ``sample_labelled_documents``.

    Features are computed on the executors, and examples are returned in a deterministic order.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            features, values = featurize(batch)
            columns = {
                "order": batch["order"],
                "label": batch["label"],
                "features": RaggedArray(
                    features.values.astype(np.int32), features.offsets
                ).to_lists(),
                "values": RaggedArray(
                    values.astype(np.float32), features.offsets
                ).to_lists(),
            }
            yield pa.record_batch(columns)

    keyed_df = sample_df.withColumn("order", F.xxhash64(*sample_df.columns))
    examples = (
        keyed_df.mapInArrow(featurize_partition, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("order")
    )
    features = RaggedArray.of_lists(examples["features"])
    values = RaggedArray.of_lists(examples["values"])
    return SparseRows(features, values.values), np.asarray(examples["label"], float)
