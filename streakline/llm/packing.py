"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its documents in a streaming pass, so no text or tokens are shuffled.
A task keeps a bounded number of sequences open. Each piece is assigned to the best-fitting open
sequence; if a new one is needed at the limit, the fullest is closed (Csirik and Johnson,
"Bounded space on-line bin packing: best is better than first", 2001).
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.llm.arrays import RaggedArray, concat_ranges, slice_batches_by_text_size
from streakline.llm.tokenizer import Encoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
# Each task ends with a few partially filled sequences; a minimum task size limits that waste.
_MIN_DOCUMENTS_PER_TASK = 1000
_SEQUENCE_BITS_PER_TASK = 32


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of the bitset marks a bin with ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = self._open = self._opened = 0
        self._by_free: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and the item's offset."""
        free_space = self._least_free(size)
        if free_space is not None:
            bin_id = self._remove(free_space)
        else:
            if self._open == self._limit:
                self._remove(self._least_free(0))
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > size:
            self._add(bin_id, free_space - size)
        return bin_id, self._capacity - free_space

    def _least_free(self, min_space: int) -> int | None:
        fit_mask = self._bitset >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _add(self, bin_id: int, free_space: int) -> None:
        self._by_free[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._open += 1

    def _remove(self, free_space: int) -> int:
        bin_id = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id


def pack_documents(
    docs_df: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    eos_token_id: int = 0,
    open_bins: int = 256,
    lookahead: int = 512,
) -> DataFrame:
    """Pack each document's tokens plus ``eos_token_id`` into sequences of at most ``capacity``.

    Only documents that exceed the capacity are split: the first piece holds the remainder and the
    rest are full. Each group of ``lookahead`` pieces is packed longest first, which saves about 1%
    of sequences; a lookahead of 1 packs them in arrival order.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` in the document, its
    ``length``, its token ``ids`` as little-endian uint32, and its ``sequence_id`` and ``offset`` in
    that sequence. Null or empty text yields only the EOS token. All rows are packed, including
    duplicates and rows with a null id. Partitions are sorted so task retries are deterministic.
    ``docs_df`` is counted first, so it should be materialized.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError(
            "the capacity, the open bins and the lookahead must be at least 1"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK
        for batch in slice_batches_by_text_size(batches, megabytes=4):
            pieces = _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), capacity, eos_token_id
            )
            bin_ids, offsets = _place(bins, pieces["length"], lookahead)
            assignments = {"sequence_id": base_sequence_id + bin_ids, "offset": offsets}
            yield pa.record_batch(pieces | assignments)

    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    n_partitions = max(texts_df.count() // _MIN_DOCUMENTS_PER_TASK, 1)
    sorted_df = texts_df.coalesce(n_partitions).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    )
    return sorted_df.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int, eos_token_id: int
) -> dict:
    """Append the EOS token, split each document into pieces and return the piece columns."""
    piece_counts = tokens.lengths // capacity + 1
    doc_idx = np.repeat(np.arange(len(tokens)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = tokens.lengths[doc_idx] % capacity + 1 + piece_idx * capacity
    length = np.minimum(end, capacity)
    token_ids = RaggedArray.of_lengths(
        np.insert(tokens.values, tokens.offsets[1:], eos_token_id), length
    )
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": token_ids.to_binary().cast(pa.binary()),
    }


def _place(bins: OpenBins, lengths: np.ndarray, lookahead: int) -> np.ndarray:
    order = np.lexsort((-lengths, np.arange(len(lengths)) // lookahead))
    assignments = np.empty((len(lengths), 2), np.int64)
    assignments[order] = [bins.place(length) for length in lengths[order].tolist()]
    return assignments.T
