"""Tokenize text and compute 64-bit hashes of words and word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from streakline.llm.arrays import RaggedArray, concat_ranges


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_parts(parts: pa.ListArray) -> RaggedArray:
    """Hash the non-empty strings in each list. Each distinct string is hashed only once."""
    strings = parts.flatten()
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    lengths = np.asarray(pc.list_value_length(parts).fill_null(0))
    hashed = RaggedArray.of_lengths(hashes[np.asarray(encoded.indices)], lengths)
    return hashed.where(np.asarray(pc.binary_length(strings)) > 0)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split each text on ASCII whitespace and hash its words in order."""
    return hash_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each row's ``width``-word shingles. Shorter rows yield one shingle, empty rows none."""
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        updated = splitmix64_finalize(
            hashes + words.values.take(starts + position, mode="clip")
        )
        hashes = np.where(starts + position < ends, updated, hashes)
    return RaggedArray.of_lengths(hashes, counts)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingle hashes in ascending order."""
    return hash_shingles(hash_words(texts), width).distinct()[0]
