"""Match lexicon terms in text, including obfuscated spellings."""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import ahocorasick

STEM_WILDCARD = "*"

# Cyrillic, Greek and Latin homoglyphs, keyed by the ASCII letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒ",
    "c": "сСϲϹ",
    "d": "ԁԀ",
    "e": "еЕεΕ",
    "g": "ɡԍ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏӀ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛԚ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝԜω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Zero-width characters: soft hyphen, zero-width space and joiners, and the byte-order mark.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Leetspeak substitutions. 1, ! and | can mean either i or l, so both letters normalize to i.
_DIGIT_TO_LETTER = bytes.maketrans(b"0134578", b"oieastb")
_SYMBOL_TO_LETTER = bytes.maketrans(b"@$!|l", b"asiii")

_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_OBFUSCATED_CHAR_PATTERN = re.compile(
    f"[{''.join(_HOMOGLYPH_TO_LETTER)}{_INVISIBLE_CHARS}]"
)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


def _normalize_text(text: str) -> str:
    """Map homoglyphs, drop invisible characters, apply NFKC, lowercase and collapse whitespace."""
    cleaned = _OBFUSCATED_CHAR_PATTERN.sub(
        lambda match: _HOMOGLYPH_TO_LETTER.get(match[0], ""), text
    )
    return " ".join(unicodedata.normalize("NFKC", cleaned).lower().split())


def _apply_translations(text: str, *tables: bytes) -> str:
    encoded = text.encode()
    for table in tables:
        encoded = encoded.translate(table)
    return encoded.decode()


def extract_normalized_words(text: str) -> set[str]:
    """Return the distinct non-numeric words, with homoglyphs and digits mapped to letters."""
    words = filter(
        _LETTER_PATTERN.search, set(_WORD_PATTERN.findall(_normalize_text(text)))
    )
    return set(_apply_translations(" ".join(words), _DIGIT_TO_LETTER).split())


def canonicalize_term(term: str) -> str:
    """Return the canonical form shared by all obfuscated variants of a term."""
    return _apply_translations(
        _normalize_text(term), _DIGIT_TO_LETTER, _SYMBOL_TO_LETTER
    )


class TermMatcher:
    """An Aho-Corasick matcher that finds all ``terms`` in a single pass over a text.

    Terms and ``allowlist`` entries are words or phrases matched on word boundaries, except that a
    stem such as "idiot*" matches any suffix. A match inside an allowlisted phrase is ignored, such
    as "trash" in "trash can".
    """

    def __init__(self, terms: Sequence[str], allowlist: Sequence[str] = ()):
        patterns: defaultdict[str, dict[bool, int | None]] = defaultdict(dict)
        for term_index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in allowlist),
        ]:
            if key := canonicalize_term(phrase.removesuffix(STEM_WILDCARD)):
                patterns[key][phrase.endswith(STEM_WILDCARD)] = term_index
        self._automaton = ahocorasick.Automaton()
        for key, term_indices in patterns.items():
            self._automaton.add_word(key, (term_indices, len(key)))
        self._automaton.make_automaton()

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return the match counts keyed by term index, and the total word count."""
        normalized = _normalize_text(text)
        matches = sorted(self._matches(normalized))
        allowlist_ends = accumulate(
            (0 if is_term else end for _, is_term, end, _ in matches), max
        )
        hits = (
            term_index
            for (_, _, end, term_index), allowlist_end in zip(matches, allowlist_ends)
            if end > allowlist_end
        )
        return Counter(hits), normalized.count(" ") + bool(normalized)

    def _matches(self, normalized: str) -> Iterator[tuple[int, bool, int, int | None]]:
        """Yield ``(start, is_term, end, term_index)`` for each match.

        Word boundaries are checked before symbols are mapped to letters, so "idiot!" ends at "t".
        """
        if not len(self._automaton):
            return
        for last_index, (term_indices, length) in self._automaton.iter(
            _apply_translations(normalized, _DIGIT_TO_LETTER, _SYMBOL_TO_LETTER)
        ):
            start = last_index + 1 - length
            end = last_index + 1
            if normalized[start - 1 : start].isalnum() or not _LETTER_PATTERN.search(
                normalized, start, end
            ):
                continue
            for is_stem, term_index in term_indices.items():
                if is_stem or not normalized[end : end + 1].isalnum():
                    yield start, term_index is not None, end, term_index
