"""Tokenize documents on executors using a vocabulary file from the ``tokenizers`` library.

An encoder is built on the driver and serialized with the tasks, so executors do not need access to
the file. It encodes whole texts exactly as the tokenizer does and adds no special tokens; a special
token that appears literally in a text is encoded as that token.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Encoding, Tokenizer

from streakline.llm.arrays import RaggedArray

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level vocabularies map these bytes to themselves and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Cannot occur inside a word, because texts are split at every space that follows a letter.
_WORD_SEPARATOR = "x y"
# A run of a million whitespace characters would overflow the regex engine's stack in ``tiktoken``.
_MAX_WORD_LENGTH = 2**19


@dataclass
class Encoder:
    """Encoder for any tokenizer, configured by the serialized JSON in ``settings``."""

    settings: str

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.settings)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, treating null as empty."""
        ids = [encoding.ids for encoding in self._encodings(texts)]
        return RaggedArray.of_lengths(
            np.fromiter(chain(*ids), TOKEN_ID_DTYPE), [*map(len, ids)]
        )

    def spans(self, texts: pa.Array) -> RaggedArray:
        """Return the ``[start, end)`` code point offsets of each token in each text."""
        spans = [encoding.offsets for encoding in self._encodings(texts)]
        return RaggedArray.of_lengths(
            np.fromiter(chain(*spans), (np.int64, 2)), [*map(len, spans)]
        )

    def _encodings(self, texts: pa.Array) -> Iterator[Encoding]:
        for text in texts.to_pylist():
            yield self._tokenizer.encode(text or "", add_special_tokens=False)


@dataclass
class ByteLevelEncoder(Encoder):
    """Encoder for plain byte-level BPE that matches ``Encoder`` but runs several times faster.

    These tokenizers never merge across a space that follows a visible character, so each distinct
    word in a batch is encoded once with ``tiktoken`` and its tokens are reused for every occurrence.
    """

    ids: dict[bytes, int]
    special_ids: dict[str, int]

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        vocab = self.ids | {
            token.encode(): id_ for token, id_ in self.special_ids.items()
        }
        return np.bincount([*vocab.values()], [*map(len, vocab)]).astype(np.int32)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        # The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        special_tokens = self.special_ids | {_WORD_SEPARATOR: len(self._token_sizes)}
        return tiktoken.Encoding(
            "words",
            pat_str=pattern,
            mergeable_ranks=self.ids,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, treating null as empty."""
        text_bytes = RaggedArray.of_bytes(texts)
        words = RaggedArray(text_bytes.values, _word_offsets(text_bytes))
        if words.lengths.max(initial=0) > _MAX_WORD_LENGTH:
            return super().encode(texts)
        dict_encoded = words.to_binary().dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        joined_words = _WORD_SEPARATOR.join([*unique_words, ""])
        ids = self._merger.encode_to_numpy(joined_words, allowed_special="all")
        is_token = ids < len(self._token_sizes)
        unique_word_tokens = RaggedArray(
            ids, np.append(0, np.flatnonzero(~is_token) + 1)
        ).where(is_token)
        word_tokens = unique_word_tokens.take(np.asarray(dict_encoded.indices))
        first_word_idx = np.searchsorted(words.offsets, text_bytes.offsets)
        return RaggedArray(
            word_tokens.values.astype(TOKEN_ID_DTYPE, copy=False),
            word_tokens.offsets[first_word_idx],
        )

    def spans(self, texts: pa.Array) -> RaggedArray:
        """Return the ``[start, end)`` code point offsets of each token in each text."""
        tokens = self.encode(texts)
        text_bytes = RaggedArray.of_bytes(texts)
        byte_lengths = self._token_sizes[tokens.values]
        byte_ends = np.cumsum(byte_lengths)
        char_offsets = np.cumsum(
            np.append(False, text_bytes.values & 0xC0 != 0x80), dtype=np.int32
        )
        spans = np.column_stack(
            [char_offsets[byte_ends - byte_lengths + 1] - 1, char_offsets[byte_ends]]
        )
        text_starts = np.repeat(char_offsets[text_bytes.offsets[:-1]], tokens.lengths)
        return RaggedArray(spans - text_starts[:, None], tokens.offsets)


def load_encoder(path: str | None = None) -> Encoder:
    """Load an encoder from a tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    tokenizer = Tokenizer.from_file(
        path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(settings):
        return Encoder(tokenizer.to_str())
    special_ids = {token["content"]: token["id"] for token in settings["added_tokens"]}
    vocab = {
        token: id_
        for token, id_ in settings["model"]["vocab"].items()
        if token not in special_ids
    }
    if not _ids_imply_merges(tokenizer, vocab, settings["model"]["merges"]):
        return Encoder(tokenizer.to_str())
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=0x100)
    )
    byte_vocab = {
        token.translate(unicode_to_byte).encode("latin-1"): id_
        for token, id_ in vocab.items()
    }
    return ByteLevelEncoder(tokenizer.to_str(), byte_vocab, special_ids)


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    return (
        (pre_tokenizer.get("type"), settings["model"]["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (settings["normalizer"] or settings["post_processor"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    )


def _ids_imply_merges(
    tokenizer: Tokenizer, vocab: dict[str, int], merges: list[list[str]]
) -> bool:
    """Check whether merging by lowest token id, as ``tiktoken`` does, reproduces the BPE merges.

    This holds if the merges are listed in id order and every vocabulary token encodes to itself.
    """
    merged_ids = [vocab[left + right] for left, right in merges]
    return merged_ids == sorted(merged_ids) and all(
        len(tokenizer.model.tokenize(t)) == 1 for t in vocab
    )


def _word_offsets(text_bytes: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces known to follow a visible character."""
    data = text_bytes.values
    space_idx = np.flatnonzero(data == ord(" "))
    prev_byte = data.take(space_idx - 1, mode="clip")
    second_prev_byte = data.take(space_idx - 2, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx] = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, _UNICODE_SPACE_BYTES)
    )
    is_boundary[text_bytes.offsets] = True
    return np.flatnonzero(is_boundary)
