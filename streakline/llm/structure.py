"""Language-agnostic structure statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streakline.llm.arrays import RaggedArray
from streakline.llm.words import hash_parts, hash_shingles

# Byte categories. Unlisted bytes, including those of non-ASCII letters, fall under "other".
_BYTE_KINDS = {
    "other": "",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "blank": " \t\v\f\r",
    "line_break": "\n",
    "punctuation": ".,;:'\"()-",
    "exclamation": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
_KIND_OF_BYTE = bytes(
    max(
        category_id * (chr(byte) in chars)
        for category_id, chars in enumerate(_BYTE_KINDS.values())
    )
    for byte in range(256)
)
_IS_SPACE = bytes(chr(byte) in string.whitespace for byte in range(256))


def _translate_bytes(text_bytes: RaggedArray, table: bytes) -> np.ndarray:
    return np.frombuffer(text_bytes.values.tobytes().translate(table), np.uint8)


def compute_byte_ratios(text_bytes: RaggedArray) -> dict[str, np.ndarray]:
    """Return the fraction of each text's bytes in each byte category."""
    categories = RaggedArray(
        _translate_bytes(text_bytes, _KIND_OF_BYTE), text_bytes.offsets
    )
    counts = np.array(
        [np.bincount(row, minlength=len(_BYTE_KINDS)) for row in categories]
    )
    return dict(zip(_BYTE_KINDS, _ratio(counts.T, text_bytes.lengths), strict=True))


def count_words(text_bytes: RaggedArray) -> np.ndarray:
    """Count the words in each text, delimited by ASCII whitespace."""
    is_space = _translate_bytes(text_bytes, _IS_SPACE).view(bool)
    is_boundary = np.concatenate([[True], is_space])
    is_boundary[text_bytes.offsets] = True
    return text_bytes.reduce(is_boundary[:-1] & ~is_space)


def compute_structure_statistics(
    texts: pa.Array, words: RaggedArray
) -> dict[str, np.ndarray]:
    """Compute byte composition, length and repetition statistics per text, all in [0, 1]."""
    text_bytes = RaggedArray.of_bytes(texts)
    lines = hash_parts(pc.split_pattern(texts, "\n"))
    vocabulary, counts = words.distinct()
    return compute_byte_ratios(text_bytes) | {
        "words": _log_scale(words.lengths, 100_000),
        "word_length": _log_scale(_ratio(text_bytes.lengths, words.lengths), 30),
        "line_length": _log_scale(_ratio(words.lengths, lines.lengths), 10_000),
        "top_word": _ratio(
            vocabulary.reduce(counts, np.maximum) - 1, words.lengths
        ).clip(0),
        "repeated_words": _ratio(words.lengths - vocabulary.lengths, words.lengths),
        "repeated_phrases": _duplicate_ratio(hash_shingles(words, 3)),
        "repeated_lines": _duplicate_ratio(lines),
    }


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _log_scale(sizes: np.ndarray, max_size: int) -> np.ndarray:
    return np.log1p(np.minimum(sizes, max_size)) / np.log1p(max_size)


def _duplicate_ratio(hashes: RaggedArray) -> np.ndarray:
    return _ratio(hashes.lengths - hashes.distinct()[0].lengths, hashes.lengths)
