"""SentencePiece encoding (using batched Viterbi search) and decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kerbline.llm.arrays import (
    HASH_BASE,
    counts_to_offsets,
    factorize,
    lookup_sorted,
    slice_by_weight,
    to_list_array,
)
from kerbline.llm.frames import quoted_col, with_text_udf_columns
from kerbline.llm.pieces import BLOCK_BYTES, WORD_START, PieceVocabulary
from kerbline.llm.viterbi import NO_PIECE, ViterbiSegmenter

UNKNOWN_TEXT = " ⁇ "
_TOKENS_PER_BATCH = 1 << 17
# Sentinel for a substring that is not a prefix of any piece.
_DEAD_END = -2


def encode_texts(
    docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the piece IDs of the full text without BOS or EOS tokens.

    Null or empty text yields an empty array. Ties between paths are broken in favour of the
    longest final piece. Rows are encoded independently.
    """
    encoder = PieceEncoder(vocabulary)
    return with_text_udf_columns(
        docs, text_col, "token_ids array<int>", encoder.encode, BLOCK_BYTES
    )


def decode_texts(
    df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, the original text after the model's normalisation.

    A null or empty array yields an empty string. Null and out-of-range IDs decode as the unknown
    piece, and byte pieces that form invalid UTF-8 decode as U+FFFD. The model's whitespace marker,
    U+2581, decodes as a space.
    """
    decoder = PieceDecoder(vocabulary)

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return decoder.decode(token_ids)

    return df.withColumn("decoded_text", decode_udf(quoted_col(ids_col)))


def encode_and_check(
    docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding reproduces the text).

    Null text is treated as empty.
    """
    encoder = PieceEncoder(vocabulary)
    decoder = PieceDecoder(vocabulary)

    def check_round_trip(texts: pa.Array) -> list[pa.Array]:
        (token_ids,) = encoder.encode(texts)
        return [
            token_ids,
            token_ids.value_lengths(),
            pc.equal(decoder.decode(token_ids), texts),
        ]

    output_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_text_udf_columns(
        docs, text_col, output_schema, check_round_trip, BLOCK_BYTES
    )


class PieceEncoder:
    """Encoder that looks up pieces by substring hash and backtracks along the Viterbi path."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._viterbi = ViterbiSegmenter(vocabulary)
        hash_to_id = {}
        for piece_id, text in vocabulary.pieces.items():
            key = 0
            for char in text:
                key = (key * HASH_BASE + ord(char) + 1) % (1 << 64)
                hash_to_id.setdefault(key, NO_PIECE)
            hash_to_id[key] = piece_id
        self._keys = np.array(sorted(hash_to_id), np.uint64)
        self._pieces = np.array(
            [hash_to_id[key] for key in self._keys.tolist()], np.int32
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the piece IDs of each text as a single output column."""
        words = self._vocabulary.split(texts)
        fallbacks = dict(self._vocabulary.fallbacks(words.distinct))
        word_indices = [np.array(list(fallbacks), np.int64)]
        encoded = [pa.array(fallbacks.values(), pa.list_(pa.int32()))]
        for batch_indices, codepoints in self._vocabulary.equally_long(words.distinct):
            word_indices.append(batch_indices)
            encoded.append(self._best_paths(self._lattice(codepoints)))
        ids_by_word = pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(word_indices))
        )
        token_ids = ids_by_word.take(words.codes)
        return [
            to_list_array(
                token_ids.flatten(), token_ids.offsets.to_numpy()[words.bounds]
            )
        ]

    def _lattice(self, codepoints: np.ndarray) -> np.ndarray:
        """Build the lattice, extending each piece prefix by one character per pass."""
        n_words, length = codepoints.shape
        lattice = self._viterbi.empty_lattice(n_words, length)
        word_idx, end = np.divmod(np.arange(codepoints.size), length)
        hashes = np.zeros(codepoints.size, np.uint64)
        for piece_length in range(1, lattice.shape[2] + 1):
            hashes = hashes * HASH_BASE + codepoints[word_idx, end] + 1
            unique_hashes, codes = factorize(hashes)
            piece_ids = lookup_sorted(
                self._keys, self._pieces, unique_hashes, _DEAD_END
            )[codes]
            lattice[end, word_idx, -piece_length] = np.maximum(piece_ids, NO_PIECE)
            active = np.flatnonzero((piece_ids != _DEAD_END) & (end < length - 1))
            word_idx = word_idx[active]
            end = end[active] + 1
            hashes = hashes[active]
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> pa.ListArray:
        length, n_words, _ = lattice.shape
        backpointers = np.fromiter(
            self._viterbi.best_steps(lattice), (np.int64, (n_words,))
        )
        on_path = np.zeros((n_words, length), bool)
        word_idx = np.arange(n_words)
        end = np.full(n_words, length - 1)
        while len(word_idx):
            on_path[word_idx, end] = True
            end = end - backpointers[end, word_idx]
            word_idx, end = word_idx[end >= 0], end[end >= 0]
        word_idx, end = np.nonzero(on_path)
        piece_ids = lattice[end, word_idx, -backpointers[end, word_idx]]
        return to_list_array(piece_ids, counts_to_offsets(on_path.sum(axis=1)))


class PieceDecoder:
    """Decoder that concatenates the UTF-8 bytes of each piece."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._unknown = vocabulary.unknown
        self._size = vocabulary.size
        piece_bytes = [b""] * vocabulary.size
        piece_bytes[vocabulary.unknown] = UNKNOWN_TEXT.encode()
        for byte, piece_id in enumerate(vocabulary.byte_pieces):
            piece_bytes[piece_id] = bytes([byte])
        leading_bytes = piece_bytes[:]
        dummy_prefix = WORD_START if vocabulary.hides_first_space else ""
        for piece_id, text in vocabulary.pieces.items():
            piece_bytes[piece_id] = text.replace(WORD_START, " ").encode()
            leading_bytes[piece_id] = (
                text.removeprefix(dummy_prefix).replace(WORD_START, " ").encode()
            )
        self._spellings = pa.array(piece_bytes + leading_bytes, pa.binary())
        self._is_written = np.array([bool(value) for value in piece_bytes])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        blocks = slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
        )
        return pa.concat_arrays(
            [self._decode_block(id_lists[block]) for block in blocks]
        )

    def _decode_block(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= self._size)] = self._unknown
        nonempty_idx = np.append(np.flatnonzero(self._is_written[ids]), len(ids))
        leading_idx = nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
        ids[leading_idx[leading_idx < offsets[1:]]] += self._size
        joined = pc.binary_join(to_list_array(self._spellings.take(ids), offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
