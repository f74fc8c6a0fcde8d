"""Normalise and tokenize batches of texts into flat arrays of characters or words."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbline.llm.arrays import counts_to_offsets

SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """Normalised texts stored as a flat array of code points.

    Text ``i`` is ``points[bounds[i]:bounds[i + 1]]``. ``sources`` maps each code point to its
    position in the concatenated input.
    """

    points: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    source_bounds: np.ndarray

    def offsets(self, positions: np.ndarray, text_ids: np.ndarray | int) -> np.ndarray:
        """Map normalised ``positions`` to code point offsets within their original texts."""
        return self.sources[positions] - self.source_bounds[text_ids]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )
        return hashes[self.codes]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def is_letter_or_mark(char: str) -> bool:
    """Return whether ``char`` is a letter or combining mark (many scripts use marks for vowels)."""
    return unicodedata.category(char)[0] in "LM"


def normalize_texts(
    texts: pa.Array, char_filter: Callable[[str], bool]
) -> NormalizedTexts:
    """Keep the lowercased runs of characters passing ``char_filter``, each followed by a space."""
    strings = texts.to_pylist()
    codepoints = code_points(" ".join([*strings, ""])).astype(np.intp)
    translation_table = np.full(codepoints.max(initial=0) + 1, SPACE, np.uint32)
    for char in filter(char_filter, map(chr, np.flatnonzero(np.bincount(codepoints)))):
        translation_table[ord(char)] = ord(char.lower()[0])
    codepoints = translation_table[codepoints]
    keep_mask = codepoints != SPACE
    keep_mask[1:] |= codepoints[:-1] != SPACE
    source_idx = np.flatnonzero(keep_mask)
    source_offsets = counts_to_offsets([len(text) + 1 for text in strings])
    return NormalizedTexts(
        codepoints[source_idx],
        np.searchsorted(source_idx, source_offsets),
        source_idx,
        source_offsets,
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    nonempty_idx = np.flatnonzero(codes != words.dictionary.index("").as_py())
    offsets = np.searchsorted(nonempty_idx, word_lists.offsets.to_numpy())
    return TokenizedTexts(
        words.dictionary, codes[nonempty_idx].astype(np.intp), offsets
    )
