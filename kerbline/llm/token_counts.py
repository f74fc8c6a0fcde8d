"""Count SentencePiece tokens without materializing the token IDs."""

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.arrays import segment_sums
from kerbline.llm.frames import with_text_udf_columns
from kerbline.llm.pieces import BLOCK_BYTES, PieceVocabulary
from kerbline.llm.viterbi import ViterbiSegmenter


def count_tokens(
    docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens.

    Null or empty text has zero tokens. Rows are counted independently.
    """
    counter = TokenCounter(vocabulary)
    return with_text_udf_columns(
        docs, text_col, "n_tokens long", counter.count, BLOCK_BYTES
    )


class TokenCounter:
    """Counter that matches pieces with Aho-Corasick and tracks only the Viterbi path's length."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._viterbi = ViterbiSegmenter(vocabulary)
        self._sizes = np.zeros(vocabulary.size, np.int64)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, text in vocabulary.pieces.items():
            self._matcher.add_word(text, piece_id)
            self._sizes[piece_id] = len(text)
        self._matcher.make_automaton()

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token count of each text as a single output column."""
        words = self._vocabulary.split(texts)
        counts = np.zeros(len(words.distinct), np.int32)
        for word_idx, piece_ids in self._vocabulary.fallbacks(words.distinct):
            counts[word_idx] = len(piece_ids)
        for batch_indices, codepoints in self._vocabulary.equally_long(words.distinct):
            counts[batch_indices] = self._count_batch(codepoints)
        return [segment_sums(counts[words.codes], words.bounds).astype(np.int64)]

    def _count_batch(self, codepoints: np.ndarray) -> np.ndarray:
        n_words, length = codepoints.shape
        matches = self._matcher.iter(codepoints.tobytes().decode("utf-32-le"))
        match_ends, piece_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        (word_idx, end), piece_lengths = (
            np.divmod(match_ends, length),
            self._sizes[piece_ids],
        )
        in_word = np.flatnonzero(piece_lengths <= end + 1)
        lattice = self._viterbi.empty_lattice(n_words, length)
        lattice[end[in_word], word_idx[in_word], -piece_lengths[in_word]] = piece_ids[
            in_word
        ]
        counts = np.zeros((length + 1, n_words), np.int32)
        all_words = np.arange(n_words)
        for pos, best_lengths in enumerate(self._viterbi.best_steps(lattice), 1):
            counts[pos] = counts[pos - best_lengths, all_words] + 1
        return counts[-1]
