"""Document quality classifier: a factorisation machine over word, structure and metadata features.

The pairwise terms capture feature interactions: for example, repeated words are normal in a long
text but signal low quality in a short one. The model is trained on a bounded sample of labelled
documents, and scoring runs within each partition without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.llm.arrays import RaggedArray, SparseRows, apply_text_udf
from streakline.llm.factorization import FactorizationMachine
from streakline.llm.labels import collect_examples, sample_labelled_documents
from streakline.llm.structure import compute_structure_statistics
from streakline.llm.words import hash_words

# Words, metadata values and binned statistics use disjoint ranges of feature indices.
_WORD_FEATURES = 2**14
_METADATA_FEATURES = 2**12
_STATISTIC_FEATURES = 2**9
_LEVELS = 12
_DEFAULT_QUALITY_SCORE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the ``metadata`` columns it uses alongside the text."""

    machine: FactorizationMachine
    metadata: tuple[str, ...] = ()


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit a quality model on ``labels_df`` (``doc_id`` and ``label_col``, where 1 is high quality).

    ``metadata`` lists low-cardinality columns of ``docs_df``, such as language; null is treated as
    its own category. Features for at most ``max_examples`` documents are collected to the driver.
    If there are no labels, every document scores about 0.9.
    """
    inputs_df = docs_df.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    sample_df = sample_labelled_documents(inputs_df, labels_df, label_col, max_examples)
    features, labels = collect_examples(sample_df, _extract_features)
    n_features = _WORD_FEATURES + _METADATA_FEATURES + _STATISTIC_FEATURES
    classifier = FactorizationMachine.fit(
        features, labels, n_features, rank, _DEFAULT_QUALITY_SCORE
    )
    return QualityModel(classifier, tuple(metadata))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that a row's full ``text`` is high quality.

    Rows are scored independently, so duplicates get the same score. Null text is treated as empty.
    """
    classifier = model.machine
    return apply_text_udf(
        lambda batch: pa.array(classifier.probabilities(_extract_features(batch))),
        "double",
        metadata=_hash_metadata(model.metadata),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata]
    return F.array(*hashes).cast("array<long>")


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    words = hash_words(batch["text"])
    statistics = np.column_stack(
        [*compute_structure_statistics(batch["text"], words).values()]
    )
    metadata = RaggedArray.of_lists(batch["metadata"])
    feature_groups = [
        _word_features(words),
        _metadata_features(metadata),
        _level_features(statistics),
    ]
    rows, feature_ids, values = map(np.concatenate, zip(*feature_groups, strict=True))
    row_order = np.argsort(rows, kind="stable")
    return SparseRows(
        RaggedArray.of_lengths(feature_ids[row_order], np.bincount(rows)),
        values[row_order],
    )


def _word_features(words: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight hashed words by sqrt(relative frequency), so the norm is independent of text length."""
    terms, counts = RaggedArray(
        (words.values % _WORD_FEATURES).astype(int), words.offsets
    ).distinct()
    return terms.rows, terms.values, np.sqrt(counts / words.lengths[terms.rows])


def _metadata_features(
    hashes: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    feature_ids = _WORD_FEATURES + hashes.values % _METADATA_FEATURES
    return hashes.rows, feature_ids, np.ones(len(feature_ids))


def _level_features(
    statistics: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interpolate each statistic between its two nearest bins, which are densest near 0."""
    position = np.sqrt(statistics) * (_LEVELS - 1)
    weights = (1 - np.abs(position[:, :, None] - np.arange(_LEVELS))).reshape(
        len(position), -1
    )
    rows, bins = np.nonzero(weights > 0)
    return rows, _WORD_FEATURES + _METADATA_FEATURES + bins, weights[rows, bins]
