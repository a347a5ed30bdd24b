"""Tests for packing documents into sequences."""

import math
import random
import struct
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streakline.llm.packing import OpenBins, assemble_sequences, pack_documents
from streakline.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def compute_expected_chunks(tokenizer, docs: list[tuple], capacity: int) -> list[tuple]:
    """Return the document ID, index, start, length and packed token IDs of every chunk.

    Documents are split from the end, so only the first chunk can be shorter than ``capacity``.
    """
    chunks = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            packed = struct.pack(f"<{end - start}I", *ids[start:end])
            chunks.append((doc_id, chunk_index, start, end - start, packed))
    return chunks


def count_sequence_tokens(chunks, capacity: int) -> dict[int, int]:
    """Count tokens per sequence, asserting that chunks are contiguous and within capacity."""
    token_counts = {}
    for sequence_id, offset, length in collect_sorted_rows(
        chunks.select("sequence_id", "offset", "length")
    ):
        assert (
            offset == token_counts.get(sequence_id, 0) and offset + length <= capacity
        )
        token_counts[sequence_id] = offset + length
    return token_counts


@settings(deadline=None, derandomize=True)
@given(sizes=st.lists(st.integers(1, 20), max_size=80), limit=st.integers(1, 5))
def test_bitset_placement_matches_brute_force_best_fit(sizes, limit):
    bins, open_fills = OpenBins(20, limit), []
    for size in sizes:
        best_fill = max((fill for fill in open_fills if fill + size <= 20), default=0)
        if best_fill or len(open_fills) == limit:
            open_fills.remove(best_fill or max(open_fills))
        open_fills += [best_fill + size] * (best_fill + size < 20)
        assert bins.place(size)[1] == best_fill


def test_packs_edge_case_and_duplicate_rows_without_token_loss(
    spark, encoder, tokenizer
):
    rng = random.Random(2)
    boundary_texts = [" a" * count for count in (14, 15, 16, 31, 32)]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, prose(rng, 5000)]
    texts += [prose(rng, rng.randrange(8)) for _ in range(3000)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = add_conflicting_columns(
        table(spark, rows).repartition(5), "ids piece length offset"
    )
    chunks = pack_documents(docs, encoder, capacity=16, open_bins=8, lookahead=4)

    assert_same_rows(
        chunks.drop("sequence_id", "offset"),
        compute_expected_chunks(tokenizer, rows, 16),
    )
    assert (
        len({sequence_id >> 32 for sequence_id in count_sequence_tokens(chunks, 16)})
        == 3
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(chunks).collect()}
    for chunk in chunks.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_packing_is_independent_of_row_order_within_partition(spark, encoder):
    rows = [(doc_id, " a" * (doc_id * 7 % 23)) for doc_id in range(100)]
    forward_chunks, reversed_chunks = (
        pack_documents(table(spark, input_rows), encoder, 32)
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_chunks, reversed_chunks)
    assert "Exchange" not in get_physical_plan(forward_chunks)


def test_handles_empty_table_and_rejects_zero_capacity(spark, encoder):
    assert pack_documents(table(spark, []), encoder).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        pack_documents(table(spark, []), encoder, capacity=0)


def test_sample_packs_into_near_minimum_sequence_count(spark, sample_dir, tokenizer):
    chunks = packed_pieces(spark, sample_dir)
    expected = compute_expected_chunks(
        tokenizer, stored(sample_dir, "documents", "doc_id", "text"), 2048
    )
    checksums = [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    assert_same_rows(chunks.drop("sequence_id", "offset"), checksums)
    token_counts = count_sequence_tokens(chunks, 2048)
    assert len(token_counts) <= 1.005 * math.ceil(sum(token_counts.values()) / 2048)
