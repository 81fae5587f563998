"""Vectorised word tokenisation and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache, cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from farehouse.llm.batches import Ragged, concat_ranges

# For word counts, a word is any sequence of characters delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITE_SPACE = list(b" \t\n\v\f\r")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

# Unicode has letters and digits only in its first four planes.
_LETTERS_END = 0x40000
# Scripts written without spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPTS = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0x20000, 0x40000),
]
_SINGLE_CHAR_WORD_FLAG = 1 << 30


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix in which every input bit affects every output bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(_FIRST_MIX)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(_SECOND_MIX)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


class SpanHashes:
    """A 64-bit polynomial rolling hash that hashes any span of an integer sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers, self._falling = _powers(2 ** max(20, len(symbols).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, np.int64)
        np.multiply(symbols, powers[: len(symbols)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._falling[starts]
            + ((ends - starts) << 32)
        )


@lru_cache(maxsize=2)
def _powers(n: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(n, base, np.uint64)).view(np.int64)
        for base in (_GOLDEN, pow(_GOLDEN, -1, 2**64))
    ]


# An alphabet is a lookup table from code point to normalised symbol, with 0 for word delimiters.


@cache
def non_space_ascii_lower() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases only A to Z."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.int32)
    symbols[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    symbols[_WHITE_SPACE] = 0
    return symbols


@cache
def non_space_lower() -> np.ndarray:
    """Return an alphabet that splits on Unicode whitespace and lowercases all letters."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.int32)
    symbols[:_LETTERS_END] = [
        0 if c.isspace() else ord(c.lower()[0]) + 1
        for c in map(chr, range(_LETTERS_END))
    ]
    return symbols


@cache
def letters(with_digits: bool = False) -> np.ndarray:
    """Return an alphabet whose words consist of lowercased letters, combining marks and optionally digits."""
    categories = "LMN" if with_digits else "LM"
    is_word_char = np.zeros(sys.maxunicode + 1, bool)
    is_word_char[:_LETTERS_END] = [
        unicodedata.category(c)[0] in categories for c in map(chr, range(_LETTERS_END))
    ]
    return non_space_lower() * is_word_char


@cache
def letters_or_single_signs() -> np.ndarray:
    """Return an alphanumeric alphabet that treats each character of an unspaced script as a separate word."""
    symbols = letters(with_digits=True).copy()
    for start, end in _UNSPACED_SCRIPTS:
        symbols[start:end][symbols[start:end] > 0] += _SINGLE_CHAR_WORD_FLAG
    return symbols


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, where text ``i`` begins at
    ``origins[i]``. Its words have indices in ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray):
        self.texts = as_strings(texts)
        self.origins = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        self.code_points = np.frombuffer(
            " ".join(["", *self.texts, ""]).encode("utf-32-le"), np.int32
        )
        symbols = alphabet.take(self.code_points)
        is_word_char = symbols > 0
        is_joinable = (symbols > 0) & (symbols < _SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.hash_characters = SpanHashes(symbols)
        self.hashes = self.hash_characters(self.starts, self.ends)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hash_words(self) -> SpanHashes:
        return SpanHashes(self.hashes)

    def window_starts(self, n: int) -> np.ndarray:
        """Return the start index of every sliding window of ``n`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def shingles(self, n: int) -> Ragged:
        """Return each text's hashed ``n``-word shingles, including duplicates. A shorter non-empty text is one shingle."""
        counts = np.maximum(self.counts - n + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        lengths = np.repeat(np.minimum(self.counts, n), counts)
        return Ragged.of_lengths(self.hash_words(starts, starts + lengths), counts)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of one occurrence of each distinct word, and the vocabulary id of every word."""
        word_ids, unique_hashes = pd.factorize(self.hashes)
        vocab_positions = np.empty(len(unique_hashes), np.int64)
        vocab_positions[word_ids] = np.arange(len(word_ids))
        return vocab_positions, word_ids

    def character_ngrams(
        self, word_indices: np.ndarray, sizes: Iterable[int], margin: int = 0
    ) -> list[Ragged]:
        """Return the given words' hashed character n-grams for each size. A ``margin`` of 1 adds boundary markers."""
        starts = self.starts[word_indices] - margin
        ends = self.ends[word_indices] + margin
        ngrams = []
        for n in sizes:
            counts = np.maximum(ends - starts - n + 1, 0)
            offsets = concat_ranges(starts, counts)
            ngrams.append(
                Ragged.of_lengths(self.hash_characters(offsets, offsets + n), counts)
            )
        return ngrams


def feature_buckets(feature_groups: list[Ragged], n_buckets: int) -> Ragged:
    """Concatenate each word's hashed features and map them to buckets. ``n_buckets`` must be a power of two."""
    lengths = sum(group.lengths for group in feature_groups)
    merged = Ragged.of_lengths(np.empty(lengths.sum(), np.int32), lengths)
    write_offsets = merged.bounds[:-1].copy()
    for group in feature_groups:
        merged.values[concat_ranges(write_offsets, group.lengths)] = group.values & (
            n_buckets - 1
        )
        write_offsets += group.lengths
    return merged
