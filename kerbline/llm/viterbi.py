"""Viterbi forward pass over piece lattices, shared by token counting and encoding.

The search finds the highest-scoring path, which is how a unigram model tokenizes. A BPE model
merges greedily instead, but its output is the only path on which every pair of adjacent pieces
would be tokenized the same way in isolation. Masking all other transitions therefore makes the
same search reproduce the BPE tokenization exactly.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np

from kerbline.llm.arrays import lookup_sorted, hash_buckets
from kerbline.llm.pieces import PieceVocabulary

NO_PIECE = -1
_MEMO_BITS = 20


class ViterbiSegmenter:
    """Viterbi search vectorised over a batch of equal-length words, one character at a time."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._scores = np.append(vocabulary.scores, -np.inf)

    @cached_property
    def _merge_order(self) -> "_MergeOrder":
        return _MergeOrder(self._vocabulary)

    def empty_lattice(self, n_words: int, length: int) -> np.ndarray:
        """Allocate a lattice where ``[end, word, -n]`` is the length-n piece ending at ``end``."""
        return np.full(
            (length, n_words, min(length, self._vocabulary.longest)), NO_PIECE, np.int32
        )

    def best_steps(self, lattice: np.ndarray) -> Iterator[np.ndarray]:
        """For each position, yield the length of the last piece on each word's best path to it.

        Ties are broken in favour of the longest piece, matching the reference tokenizer.
        """
        length, n_words, depth = lattice.shape
        all_words = np.arange(n_words)
        # Column depth - 1 is the start of the word. Earlier columns are unreachable padding.
        best_scores = np.full((n_words, depth + length), -np.inf)
        best_scores[:, depth - 1] = 0
        last_ids = np.full(best_scores.shape, self._vocabulary.unknown, np.int64)
        for end, piece_ids in enumerate(lattice):
            path_scores = best_scores[:, end : end + depth] + self._scores[piece_ids]
            if self._vocabulary.follows_merges:
                word_idx, step = np.nonzero(path_scores > -np.inf)
                is_invalid = self._merge_order.bars(
                    last_ids[word_idx, end + step], piece_ids[word_idx, step]
                )
                path_scores[word_idx[is_invalid], step[is_invalid]] = -np.inf
            step = path_scores.argmax(axis=1)
            best_scores[:, end + depth], last_ids[:, end + depth] = (
                path_scores[all_words, step],
                piece_ids[all_words, step],
            )
            yield depth - step


class _MergeOrder:
    """Determines which pieces cannot be adjacent under a BPE model's merge order."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._piece_of = {
            text: piece_id for piece_id, text in vocabulary.pieces.items()
        }
        self._memo = np.full(1 << _MEMO_BITS, -1)
        # For each piece and merge step: the first symbol, last symbol and score of the next merge.
        shape = (vocabulary.size, vocabulary.longest)
        self._heads = np.zeros(shape, np.int64)
        self._tails = np.zeros(shape, np.int64)
        self._next_scores = np.zeros(shape)
        self._is_traced, self._forms = np.zeros((2, vocabulary.size), bool)

    def bars(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of invalid pairs. At the start of a word, ``left`` is the unknown piece."""
        keys = left * self._vocabulary.size + right
        buckets = hash_buckets(keys.view(np.uint64), _MEMO_BITS)
        cache_entries = self._memo[buckets]
        if len(misses := np.flatnonzero(cache_entries >> 1 != keys)):
            cache_entries[misses] = 2 * keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self._memo[buckets[misses]] = cache_entries[misses]
        return cache_entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and flag pairs where a merge would cross their boundary.

        Merges are applied highest score first, and leftmost first on ties.
        """
        vocabulary = self._vocabulary
        for piece_id in set(right[~self._is_traced[right]].tolist()):
            self._trace(piece_id)
        is_invalid = ~self._forms[right]
        pair_idx = np.flatnonzero(~is_invalid & (left != vocabulary.unknown))
        left_pos = left[pair_idx] * vocabulary.longest
        right_pos = right[pair_idx] * vocabulary.longest
        while len(pair_idx):
            left_score = self._next_scores.take(left_pos)
            right_score = self._next_scores.take(right_pos)
            boundary_keys = self._tails.take(
                left_pos
            ) * vocabulary.size + self._heads.take(right_pos)
            boundary_score = lookup_sorted(
                vocabulary.merges, vocabulary.merge_scores, boundary_keys, -np.inf
            )
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_invalid[pair_idx[is_merged]] = True
            left_pos = left_pos + (left_score >= right_score)
            right_pos = right_pos + (left_score < right_score)
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            pair_idx = pair_idx[is_active]
            left_pos = left_pos[is_active]
            right_pos = right_pos[is_active]
        return is_invalid

    def _trace(self, piece_id: int) -> None:
        piece_to_id = self._piece_of
        scores = self._vocabulary.scores
        symbols = list(self._vocabulary.pieces[piece_id])
        for step in range(len(symbols)):
            candidates = (left + right for left, right in pairwise(symbols))
            merge_scores = [
                scores[piece_to_id[text]] if text in piece_to_id else -np.inf
                for text in candidates
            ]
            self._next_scores[piece_id, step] = best_score = max(
                merge_scores, default=-np.inf
            )
            self._heads[piece_id, step] = piece_to_id[symbols[0]]
            self._tails[piece_id, step] = piece_to_id[symbols[-1]]
            if best_score == -np.inf:
                break
            pos = merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self._is_traced[piece_id], self._forms[piece_id] = True, len(symbols) == 1
