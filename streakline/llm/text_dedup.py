"""Near-duplicate detection with MinHash LSH, verifying every edge on the full shingle sets.

1. Sketch every text in one pass. Documents with identical shingle sets are linked directly and only
   one representative continues, so exact duplicates cost no more than any other rows.
2. Treat each bucket as a star graph: its most representative member is the centre, and only edges
   from the centre to other members are candidates. This resolves a tight cluster in linear time.
3. A star misses edges between members that do not both match the centre. In a bucket that still
   spans several components, compare the members outside the largest component with all members.

Only texts that share a bucket with a different text are shuffled. Aggregates are materialized
before they are joined back, because only then can Spark split a skewed join on a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from streakline.llm.arrays import slice_batches_by_text_size
from streakline.llm.sketches import MinHashLSH, count_shared_shingles
from streakline.llm.tiles import assign_to_tiles, sort_tile_members, get_candidate_pairs
from streakline.llm.words import build_shingle_sets
from streakline.operators.frames import broadcast_if_small
from streakline.operators.graphs import connected_components, replace_with_component
from streakline.operators.kernels import find_roots
from streakline.storage.scratch import Materializer, materialize, scratch_scope

_SKETCH_SCHEMA = (
    "id long, n_shingles long, n_bytes int, digest binary, buckets array<long>"
)
_TILE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``width``-word shingle sets reach a Jaccard ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket; it is far
    lower for more similar pairs. A higher ``rows_per_band`` gives more bands but fewer false positives.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    rows_per_band: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold above 0 and up to 1"
            )

    def banding(self) -> MinHashLSH:
        """Return the LSH banding scheme for these settings."""
        return MinHashLSH.for_threshold(
            self.threshold, self.rows_per_band, self.miss_rate
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the document has that id). A text shorter than the shingle width is one
    shingle. Null or blank texts and rows with a null id match nothing. Rows that share an id each
    get an output row and belong to the same component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    with scratch_scope(docs.sparkSession) as checkpoint:
        sketches = checkpoint(_compute_sketches(texts, config))
        valid_sketches = sketches.where(F.isnotnull("id") & (F.col("n_shingles") > 0))
        members = checkpoint(
            _find_candidate_buckets(
                checkpoint(_deduplicate_sketches(valid_sketches)), checkpoint
            )
        )
        candidate_ids = broadcast_if_small(checkpoint(members.select("id").distinct()))
        candidate_texts = checkpoint(texts.join(candidate_ids, "id", "semi").distinct())

        def verify_candidates(buckets: DataFrame) -> DataFrame:
            load = F.greatest(F.col("n_bytes") / _TILE_BYTES, F.lit(1 / tile_documents))
            tiles = assign_to_tiles(
                checkpoint(buckets), ["bucket"], load, checkpoint
            ).join(candidate_texts, "id")
            by_tile = tiles.groupBy("bucket", "tile")
            return by_tile.applyInArrow(
                lambda tile: _link_similar_documents(tile, config), "a long, b long"
            )

        centre_pairs = checkpoint(_pair_with_bucket_centres(members, checkpoint))
        components = connected_components(
            verify_candidates(_build_centre_buckets(centre_pairs))
        )
        unresolved = _merge_overlapping_buckets(
            checkpoint(_find_unresolved_buckets(centre_pairs, components, checkpoint)),
            tile_documents,
            checkpoint,
        )
        edges = (
            verify_candidates(unresolved)
            .union(components)
            .union(_link_exact_duplicates(valid_sketches, checkpoint))
        )
        singletons = sketches.select("id", "n_shingles", "id").toDF(
            "doc_id", "n_shingles", "component_id"
        )
        clustered = replace_with_component(
            singletons, "component_id", connected_components(edges)
        )
        return materialize(
            clustered.withColumn("kept", F.equal_null("doc_id", "component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each component.

    If several rows share that id, the one whose text sorts last is kept. All null-id rows are kept.
    """
    id_counts = find_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    repeated_rows = docs.join(
        broadcast_if_small(duplicate_ids.where("kept")), join_condition, "semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return docs.join(broadcast_if_small(duplicate_ids), join_condition, "anti").union(
        deduplicated.select("row.*")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    lsh = config.banding()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], config.width)
            columns = {
                "id": batch["id"],
                "n_shingles": shingle_sets.lengths,
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                "digest": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ],
                "buckets": lsh.buckets(shingle_sets).to_lists(),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.max("n_bytes").alias("n_bytes"),
        F.first("buckets").alias("buckets"),
    )


def _link_exact_duplicates(sketches: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return an edge from each exact duplicate to the smallest id with the same shingle set."""
    digest_counts = sketches.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    return sketches.join(
        checkpoint(digest_counts.where(F.col("copies") > 1)), "digest"
    ).select("id", "first")


def _find_candidate_buckets(sketches: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return the members of each ``bucket`` with a ``population`` of at least two."""
    members = sketches.select(F.explode("buckets").alias("bucket"), "id", "n_bytes")
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("population"))
    return members.join(
        checkpoint(bucket_sizes.where(F.col("population") > 1)), "bucket"
    )


def _pair_with_bucket_centres(
    members: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Pair each bucket's ``centre`` with every other member of the bucket.

    The centre is the member whose buckets have the largest total size. It is the most representative
    text and is the centre of most buckets in its cluster, which keeps distinct edges few.
    """
    centrality = members.groupBy("id").agg(F.sum("population").alias("reach"))
    centre = F.min(F.struct(-F.col("reach"), "id", "n_bytes")).alias("centre")
    centres = checkpoint(members.join(centrality, "id").groupBy("bucket").agg(centre))
    return members.join(centres, "bucket").where(F.col("id") != F.col("centre.id"))


def _build_centre_buckets(centre_pairs: DataFrame) -> DataFrame:
    """Build one bucket per centre and its paired members, with the centre as the only host."""
    member = F.struct("id", "n_bytes", F.lit(False).alias("is_host"))
    centre = F.struct("centre.id", "centre.n_bytes", F.lit(True).alias("is_host"))
    endpoints = centre_pairs.select(
        F.col("centre.id").alias("bucket"), F.inline(F.array(member, centre))
    )
    return endpoints.distinct()


def _find_unresolved_buckets(
    centre_pairs: DataFrame, components: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return the buckets whose non-centre members span multiple components.

    Members outside the largest component are marked ``is_host``. Buckets with the same centre and
    the same largest component share a ``family`` key.
    """
    members = checkpoint(
        replace_with_component(
            centre_pairs.withColumn("component", F.col("id")), "component", components
        )
    )
    largest_component = F.max(F.struct("count", "component"))["component"].alias(
        "largest"
    )
    unresolved = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component, F.count("*").alias("components"))
        .where(F.col("components") > 1)
    )
    family_key = F.xxhash64("centre.id", "largest").alias("family")
    is_host = (F.col("component") != F.col("largest")).alias("is_host")
    return members.join(checkpoint(unresolved), "bucket").select(
        "bucket", family_key, "id", "n_bytes", is_host
    )


def _merge_overlapping_buckets(
    buckets: DataFrame, tile_documents: int, checkpoint: Materializer
) -> DataFrame:
    """Merge the buckets of each ``family`` when doing so shuffles fewer texts.

    A large near-duplicate cluster fills a bucket in every band with almost the same members. Without
    merging, one outlier in each bucket would shuffle all their texts to the tiles once per band.
    """
    shuffle_cost = F.ceil(F.count_if("is_host") / tile_documents) * F.count("*")
    unmerged_costs = (
        buckets.groupBy("family", "bucket")
        .agg(shuffle_cost.alias("saved"))
        .drop("bucket")
    )
    negated_merged_costs = (
        buckets.drop("bucket").distinct().groupBy("family").agg(-shuffle_cost)
    )
    savings = (
        unmerged_costs.union(negated_merged_costs)
        .groupBy("family")
        .agg(F.sum("saved").alias("saved"))
    )
    bucket = (
        F.when(F.col("saved") > 0, F.col("family"))
        .otherwise(F.col("bucket"))
        .alias("bucket")
    )
    regrouped = buckets.join(checkpoint(savings), "family").select(
        bucket, "id", "n_bytes", "is_host"
    )
    return regrouped.distinct()


def _link_similar_documents(members: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return at most one edge per tile member, preserving the connectivity of the verified pairs."""
    tile = sort_tile_members(members)
    shingle_sets = build_shingle_sets(tile["text"], config.width)
    threshold = Fraction(str(config.threshold))
    left, right, is_candidate = get_candidate_pairs(tile)
    intersection = count_shared_shingles(shingle_sets, left, right)
    union = (
        shingle_sets.lengths[left, None] + shingle_sets.lengths[right] - intersection
    )
    rows, columns = np.nonzero(
        is_candidate
        & (intersection * threshold.denominator >= union * threshold.numerator)
    )
    ids = np.asarray(tile["id"])
    roots = ids[find_roots(left[rows], right[columns], len(ids))]
    return pa.table({"a": ids, "b": roots}).filter(ids != roots)
