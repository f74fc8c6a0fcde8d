"""SentencePiece vocabulary loading and pre-tokenization into independently encodable words."""

import os
from collections.abc import Iterator
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from kerbline.errors import InputError, ConfigurationError
from kerbline.llm.arrays import counts_to_offsets, is_run_start
from kerbline.llm.frames import iter_text_slices
from kerbline.llm.text import TokenizedTexts, code_points
from kerbline.storage import read_bytes

Segmentation = Literal["model", "unigram"]

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"
# Each distinct word is segmented once per block, so large blocks avoid repeated work.
BLOCK_BYTES = 1 << 24
_CHARS_PER_BATCH = 1 << 16

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_KIND, _MODEL_KIND, _SPACE_IS_SUFFIX, _ADDS_PREFIX, _SQUEEZES_SPACES = (
    3,
    3,
    24,
    3,
    4,
)
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BYTE_PAIR = 1, 2


class PieceVocabulary:
    """Pieces and scores of a unigram or BPE model. User-defined pieces are not supported.

    With ``segmentation="unigram"``, a BPE model is segmented by score, ignoring its merge order.
    The output still decodes to the same text, but differs from that of the reference tokenizer.
    """

    def __init__(self, model: bytes, segmentation: Segmentation = "model") -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        fields = list(_iter_protobuf_fields(model))
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer_spec = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALIZER, b""))
        )
        model_type = trainer_spec.get(_MODEL_KIND, _UNIGRAM)
        piece_types = [
            dict(_iter_protobuf_fields(value)).get(_PIECE_KIND, _NORMAL)
            for n, value in fields
            if n == _PIECE
        ]
        self.size = len(piece_types)
        self.pieces = {
            piece_id: self.processor.id_to_piece(piece_id)
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        self.characters = {text for text in self.pieces.values() if len(text) == 1}
        if (
            model_type not in (_UNIGRAM, _BYTE_PAIR)
            or trainer_spec.get(_SPACE_IS_SUFFIX)
            or set(piece_types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or set("".join(self.pieces.values())) - self.characters
        ):
            raise InputError(
                "only unigram and byte-pair models of ordinary pieces are supported"
            )
        self.scores = [
            self.processor.get_score(piece_id) for piece_id in range(self.size)
        ]
        self.unknown = piece_types.index(_UNKNOWN)
        self.byte_pieces = [
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _BYTE
        ]
        self.hides_first_space = any(
            normalizer_spec.get(n, 1) for n in (_ADDS_PREFIX, _SQUEEZES_SPACES)
        )
        self.follows_merges = model_type == _BYTE_PAIR and segmentation == "model"
        self.longest = max(map(len, self.pieces.values()))
        self.merges, self.merge_scores = self._merges()

        # Character IDs: 0 if out of vocabulary, 1 if never part of a multi-character piece.
        bigrams = {bigram for text in self.pieces.values() for bigram in pairwise(text)}
        bigram_chars = sorted({char for bigram in bigrams for char in bigram})
        self._number = np.zeros(ord(max(self.characters)) + 2, np.int32)
        self._number[code_points("".join(self.characters))] = 1
        self._number[code_points("".join(bigram_chars))] = 2 + np.arange(
            len(bigram_chars)
        )
        self._is_cut = np.ones((len(bigram_chars) + 2,) * 2, bool)
        self._is_cut[0, 0] = False
        for left, right in bigrams:
            self._is_cut[self._number[ord(left)], self._number[ord(right)]] = False

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Normalise texts and split them into UTF-32 words at boundaries no piece can span.

        A word's characters are either all in the vocabulary or all out of vocabulary.
        """
        blocks = [self._split_block(texts[block]) for block in iter_text_slices(texts)]
        words = pa.concat_arrays(
            [block.distinct for block in blocks]
        ).dictionary_encode()
        block_offsets = counts_to_offsets([len(block.distinct) for block in blocks])
        block_code_maps = zip(
            blocks, np.split(words.indices.to_numpy(), block_offsets[1:-1]), strict=True
        )
        codes = np.concatenate(
            [code_map[block.codes] for block, code_map in block_code_maps]
        )
        offsets = counts_to_offsets(
            np.concatenate([np.diff(block.bounds) for block in blocks])
        )
        return TokenizedTexts(words.dictionary, codes, offsets)

    def equally_long(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices, code point matrix) batches of equal-length words of known characters."""
        codepoints, starts, lengths, is_known = self._lay_out(words)
        by_length = np.flatnonzero(is_known)[np.argsort(lengths[is_known])]
        for group in np.split(
            by_length, np.flatnonzero(is_run_start(lengths[by_length]))
        )[1:]:
            length = lengths[group[0]]
            for offset in range(
                0, len(group), batch_size := _CHARS_PER_BATCH // length + 1
            ):
                batch_indices = group[offset : offset + batch_size]
                yield batch_indices, codepoints[
                    starts[batch_indices, None] + np.arange(length)
                ]

    def fallbacks(self, words: pa.Array) -> Iterator[tuple[int, list[int]]]:
        """Yield the index and piece IDs of each word of out-of-vocabulary characters.

        Uses byte fallback if the model supports it, and a single unknown piece otherwise.
        """
        *_, is_known = self._lay_out(words)
        for word_idx in np.flatnonzero(~is_known).tolist():
            utf8_bytes = (
                words[word_idx].as_py().decode("utf-32-le").encode()
                if self.byte_pieces
                else b""
            )
            yield word_idx, [self.byte_pieces[byte] for byte in utf8_bytes] or [
                self.unknown
            ]

    def _lay_out(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        lengths = pc.binary_length(words).to_numpy() // 4
        starts = counts_to_offsets(lengths)[:-1]
        codepoints = np.frombuffer(words.buffers()[2], np.uint32, lengths.sum())
        return (
            codepoints,
            starts,
            lengths,
            self._number.take(codepoints[starts], mode="clip") > 0,
        )

    def _merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys (``left * size + right``) and scores of all valid merges."""
        piece_to_id = {text: piece_id for piece_id, text in self.pieces.items()}
        scores = {
            piece_to_id[text[:split_at]] * self.size
            + piece_to_id[text[split_at:]]: self.scores[piece_id]
            for piece_id, text in self.pieces.items()
            for split_at in range(1, len(text))
            if text[:split_at] in piece_to_id and text[split_at:] in piece_to_id
        }
        keys = sorted(scores)
        return np.array(keys, np.int64), np.array([scores[key] for key in keys])

    def _split_block(self, texts: pa.Array) -> TokenizedTexts:
        normalized = [self.processor.normalize(text) for text in texts.to_pylist()]
        codepoints = code_points("".join(normalized))
        text_offsets = counts_to_offsets([len(text) for text in normalized])
        char_ids = self._number.take(codepoints, mode="clip")
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            char_ids[:-1] * len(self._is_cut) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * word_offsets), pa.py_buffer(codepoints)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return TokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )


def load_vocabulary(
    spark: SparkSession, path: str | None = None, segmentation: Segmentation = "model"
) -> PieceVocabulary:
    """Load a model file from any file system, defaulting to the model in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "name a SentencePiece model file, or set TOKENIZER_DIR"
            )
        path = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    return PieceVocabulary(read_bytes(spark, path), segmentation)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message.

    Needed because the SentencePiece library does not expose a model's settings.
    """
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
