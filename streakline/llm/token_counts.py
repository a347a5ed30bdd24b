"""Per-section and per-field token counts that sum to the document's total.

Encoding each part separately gives different tokens from those a model will see. Instead, each
document is encoded once and its token spans are range-joined to the intervals of its parts. A token
that crosses a boundary is allocated by one of these rules:

- ``first``: to the part in which it starts;
- ``last``: to the part in which it ends;
- ``majority``: to the part that contains most of its characters, with ties going to the earliest.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.llm.arrays import RaggedArray, concat_ranges, slice_batches_by_text_size
from streakline.llm.tokenizer import Encoder

AllocationRule = Literal["first", "last", "majority"]

_COUNT_COLUMNS = ("start", "end", "n_tokens", "n_crossing", "doc_tokens")
_COUNT_SCHEMA = ", ".join(
    f"{name} long" for name in ("doc_id", "section", *_COUNT_COLUMNS)
)


def count_section_tokens(
    docs: DataFrame,
    encoder: Encoder,
    boundary: str = r"\n+",
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Count the tokens in each section. A section ends after a match of the ``boundary`` regex.

    Returns ``doc_id``, the zero-based ``section`` index, its ``start`` and ``end`` in code points,
    ``n_tokens``, ``n_crossing`` (how many of those tokens overlap another section) and ``doc_tokens``
    (the document total). A null or empty text yields one section with no tokens. Each row is counted
    independently, including duplicate rows and rows with a null id.
    """
    pattern = re.compile(boundary)

    def get_section_sizes(batch: pa.RecordBatch) -> RaggedArray:
        sizes = [
            _compute_section_sizes(pattern, text or "")
            for text in batch["text"].to_pylist()
        ]
        return RaggedArray.of_lengths(np.concatenate(sizes), [*map(len, sizes)])

    return _count_tokens(
        docs.select(F.col("doc_id").cast("long"), "text"),
        encoder,
        get_section_sizes,
        rule,
    )


def count_field_tokens(
    docs: DataFrame,
    encoder: Encoder,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Count each field's tokens within the text formed by concatenating ``fields``.

    Returns the columns of ``count_section_tokens``, with the ``field`` name in place of the section
    index. A null field is treated as empty, and each ``separator`` belongs to the preceding field.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    parts = [*(F.concat(value, F.lit(separator)) for value in values[:-1]), values[-1]]
    concatenated = docs.select(
        F.col("doc_id").cast("long"),
        F.concat(*parts).alias("text"),
        F.array(*map(F.length, parts)).alias("sizes"),
    )
    counts = _count_tokens(
        concatenated, encoder, lambda batch: RaggedArray.of_lists(batch["sizes"]), rule
    )
    field_name = F.get(F.lit(list(fields)), F.col("section").cast("int"))
    return counts.select("doc_id", field_name.alias("field"), *_COUNT_COLUMNS)


def _compute_section_sizes(boundary: re.Pattern, text: str) -> np.ndarray:
    split_offsets = {match.end() for match in boundary.finditer(text)} - {0, len(text)}
    return np.diff([0, *sorted(split_offsets), len(text)])


def _count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    get_part_sizes: Callable[[pa.RecordBatch], RaggedArray],
    rule: AllocationRule,
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"the rule must be one of {get_args(AllocationRule)}, not {rule}"
        )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches, megabytes=2):
            token_spans = encoder.spans(batch["text"])
            part_sizes = get_part_sizes(batch)
            # Use offsets into the concatenated texts so one sorted join covers the whole batch.
            bounds = np.append(0, np.cumsum(part_sizes.values))
            doc_offsets = bounds[part_sizes.offsets[:-1]]
            doc_idx = part_sizes.rows
            starts, ends = token_spans.values.T + np.repeat(
                doc_offsets, token_spans.lengths
            )
            part_idx, crossing_idx = _allocate_tokens(starts, ends, bounds, rule)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "section": np.arange(len(doc_idx)) - part_sizes.offsets[doc_idx],
                "start": bounds[:-1] - doc_offsets[doc_idx],
                "end": bounds[1:] - doc_offsets[doc_idx],
                "n_tokens": np.bincount(part_idx, minlength=len(doc_idx)),
                "n_crossing": np.bincount(
                    part_idx[crossing_idx], minlength=len(doc_idx)
                ),
                "doc_tokens": token_spans.lengths[doc_idx],
            }
            yield pa.record_batch(columns)

    return docs.mapInArrow(count_batch_tokens, _COUNT_SCHEMA)


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's allocated part index and the indices of tokens that cross a boundary."""
    first_part = np.searchsorted(bounds[1:-1], starts, side="right")
    crossing_idx = np.flatnonzero(ends > bounds[first_part + 1])
    last_part = np.searchsorted(bounds[1:-1], ends[crossing_idx], side="left")
    part_idx = first_part.copy()
    if rule == "last":
        part_idx[crossing_idx] = last_part
    elif rule == "majority":
        n_parts = last_part - first_part[crossing_idx] + 1
        token_idx = np.repeat(crossing_idx, n_parts)
        candidate_parts = concat_ranges(first_part[crossing_idx], n_parts)
        part_starts = bounds[candidate_parts]
        part_ends = bounds[candidate_parts + 1]
        overlap = np.minimum(ends[token_idx], part_ends) - np.maximum(
            starts[token_idx], part_starts
        )
        overlap_order = np.lexsort((-overlap, token_idx))
        part_idx[crossing_idx] = candidate_parts[
            overlap_order[np.cumsum(n_parts) - n_parts]
        ]
    return part_idx, crossing_idx
