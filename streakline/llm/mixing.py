"""Mix data sources according to target weights, measured in words.

Each source is repeated for as many full epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir",
2006): each document gets an exponentially distributed key divided by its quality weight, and
documents are selected in key order until their cumulative size reaches the remainder.

The resulting plan has one row per source with its cutoff key. A document is selected by comparing
its own key to the cutoff, so the texts are never sorted or grouped.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.columns import sum_or_zero
from streakline.llm.arrays import RaggedArray, apply_text_udf
from streakline.llm.structure import compute_byte_ratios, count_words
from streakline.operators.frames import join_null_safe
from streakline.storage.scratch import Materializer, materialize, scratch_scope

_MIN_QUALITY = 1e-9
_SOURCE_KEYS = ["source"]


@dataclass(frozen=True)
class MixPlan:
    """Per-source plan with ``source_size``, ``target``, full ``epochs`` and cutoff ``last_key``."""

    sources: DataFrame

    def allot(self, measured_docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and the number of output ``copies`` to each document."""
        is_sampled = F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False))
        copies = F.when(
            F.col("size") > 0, F.col("epochs") + is_sampled.cast("long")
        ).otherwise(0)
        joined_df = join_null_safe(measured_docs, self.sources, _SOURCE_KEYS)
        return joined_df.select(
            *measured_docs.columns, "source_size", "target", copies.alias("copies")
        )

    def apply(self, measured_docs: DataFrame) -> DataFrame:
        """Return the mixed corpus in the original document schema, with one row per copy."""
        repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return (
            self.allot(measured_docs)
            .select("document", F.explode(repeats))
            .select("document.*")
        )


def measure_documents(
    docs: DataFrame, quality: Column | None = None, seed: int = 0
) -> DataFrame:
    """Wrap each row in a ``document`` struct and add ``source``, ``size`` in words and ``key``.

    ``quality`` is a document's sampling weight within its source. It defaults to the squared ratio
    of plain prose characters, which excludes uppercase letters, digits and symbols. Documents with
    a null, NaN or non-positive weight rank last. A null text has size 0 and is never selected.

    The sampling key is derived from ``seed`` and ``doc_id``, or the text if the id is null. This
    makes sampling deterministic. Duplicate rows are all counted and are kept or dropped together.
    """
    measured_docs = docs.select(
        F.struct("*").alias("document"),
        "source",
        apply_text_udf(_measure_texts, "size long, prose double").alias("measures"),
        F.xxhash64(
            F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
        ).alias("draw"),
        F.lit(quality).cast("double").alias("given"),
    )
    weight = (
        F.col("measures.prose") ** 2
        if quality is None
        else F.nanvl("given", F.lit(0.0))
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    sampling_key = -F.log(uniform) / F.greatest(weight, F.lit(_MIN_QUALITY))
    return measured_docs.select(
        "document", "source", "measures.size", sampling_key.alias("key")
    )


def plan_mix(
    measured_docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> MixPlan:
    """Allocate a word budget of ``volume`` times the corpus size across sources.

    ``measured_docs`` holds each document's ``source``, ``size`` and ``key``. It is scanned three
    times, so materialize those columns first. ``weights`` maps each ``source`` to a ``weight``.
    Null is treated as a regular source, and sources without a positive weight get no allocation.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight. A source's selected word count differs from its target by at most
    half the total size of the documents that share the key at the cutoff.
    """
    with scratch_scope(measured_docs.sparkSession) as materializer:
        source_sizes = measured_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        source_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted_sources = join_null_safe(
            source_sizes, source_weights, _SOURCE_KEYS, "left"
        ).fillna({"weight": 0.0})
        targets = _with_targets(materializer(weighted_sources), volume, max_epochs)
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remainder = F.col("target") - epochs * F.col("source_size")
        sources = targets.withColumns({"epochs": epochs, "missing": remainder})
        plan_df = join_null_safe(
            sources,
            _compute_cutoff_keys(measured_docs, sources, materializer),
            _SOURCE_KEYS,
            "left",
        )
        return MixPlan(materialize(plan_df.drop("documents", "weight", "missing")))


def _measure_texts(batch: pa.RecordBatch) -> pa.StructArray:
    text_bytes = RaggedArray.of_bytes(batch["text"])
    byte_ratios = compute_byte_ratios(text_bytes)
    prose_ratio = 1 - sum(
        byte_ratios[char_class]
        for char_class in ("upper", "digit", "exclamation", "symbol")
    )
    return pa.record_batch(
        {"size": count_words(text_bytes), "prose": prose_ratio}
    ).to_struct_array()


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_size, capped_size, uncapped_weight = sources.select(
            sum_or_zero("source_size"),
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (volume * total_size - capped_size)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _compute_cutoff_keys(
    measured_docs: DataFrame, sources: DataFrame, materializer: Materializer
) -> DataFrame:
    """Find the ``last_key`` per source at which the cumulative size is closest to ``missing``.

    Uses a two-level prefix sum: first over key ranges, then over the documents in the range that
    contains the cutoff. Both levels grow only with the square root of the source size, because the
    logarithm of an exponential key is well spread regardless of the weights.
    """
    key_range = F.floor(
        F.log(F.greatest("key", F.lit(1e-300))) * F.sqrt("documents") / 8
    )
    sources_to_sample = sources.where(F.col("missing") > 0).select(
        "source", "documents", "missing"
    )
    candidate_docs = join_null_safe(
        measured_docs.select("source", "size", "key"), sources_to_sample, _SOURCE_KEYS
    )
    docs_with_range = candidate_docs.where(F.col("size") > 0).withColumn(
        "range", key_range
    )

    range_totals = docs_with_range.groupBy("source", "missing", "range").agg(
        F.sum("size").alias("size"), F.max("key").alias("top_key")
    )
    range_window = Window.partitionBy("source").orderBy("range")
    remaining_size = F.col("missing") - (
        F.sum("size").over(range_window) - F.col("size")
    )
    cutoff_ranges = materializer(
        range_totals.withColumns(
            {"left": remaining_size, "key_before": F.lag("top_key").over(range_window)}
        )
        .where((F.col("left") > 0) & (F.col("left") <= F.col("size")))
        .select("source", "range", "left", "key_before")
    )

    cutoff_docs = join_null_safe(docs_with_range, cutoff_ranges, ["source", "range"])
    key_totals = cutoff_docs.groupBy("source", "left", "key_before", "key").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("key"))
        - F.col("size") / 2
    )
    selected_key = F.when(midpoint < F.col("left"), F.col("key")).otherwise(
        F.col("key_before")
    )
    return (
        key_totals.withColumn("taken", selected_key)
        .groupBy("source")
        .agg(F.max("taken").alias("last_key"))
    )
