"""Test token counting, encoding and decoding against the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest

from kerbline.errors import InputError
from kerbline.llm.piece_codec import (
    PieceDecoder,
    PieceEncoder,
    decode_texts,
    encode_and_check,
)
from kerbline.llm.pieces import PieceVocabulary, load_vocabulary
from kerbline.llm.token_counts import TokenCounter, count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_junk_text,
    generate_prose,
    make_df,
    values,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

UNIGRAM, BYTE_PAIR, WORD = 1, 2, 3
TEXTS = [
    *(generate_prose(n, 60, lang) for lang in SYLLABLES for n in range(10)),
    *(generate_junk_text(n) for n in range(3)),
    *(f"{char * n}x{' ' * n}" for char in " -=.*" for n in range(40)),
    "def f(x):\r\n\treturn {'a': [1, 22, 333]}  # <s> <0x41> <unk>",
    *filter(None, EDGE_CASE_TEXTS),
    "",
]


def build_model_proto(scores, model_type):
    """Serialize a SentencePiece model protobuf from piece scores, with whitespace left unnormalized."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    for text, score in scores.items():
        pieces.append(
            encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        )
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + specs


def assert_matches_sentencepiece(vocabulary, texts):
    expected = vocabulary.processor.encode(texts)
    (encoded,) = PieceEncoder(vocabulary).encode(pa.array(texts))
    (counts,) = TokenCounter(vocabulary).count(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert counts.tolist() == list(map(len, expected))
    decoded = [vocabulary.processor.decode(ids) for ids in expected]
    assert PieceDecoder(vocabulary).decode(encoded).to_pylist() == decoded


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


def test_pretrained_bpe_model_matches_sentencepiece(vocabulary):
    assert_matches_sentencepiece(vocabulary, [*TEXTS, "a▁b"])
    assert_matches_sentencepiece(vocabulary, [""])


def test_unigram_model_from_bpe_pieces_matches_sentencepiece(vocabulary):
    scores = {
        text: -1 - piece_id // 4000 for piece_id, text in vocabulary.pieces.items()
    }
    assert_matches_sentencepiece(
        PieceVocabulary(build_model_proto(scores, UNIGRAM)), TEXTS
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BYTE_PAIR])
def test_tie_breaking_matches_sentencepiece(kind):
    rng = random.Random(kind)
    for _ in range(30):
        multi_char_pieces = (
            rng.choice("▁ab") + "".join(rng.choices("ab", k=n % 3 + 1))
            for n in range(14)
        )
        scores = {
            text: -rng.randint(1, 3) for text in ("▁", "a", "b", *multi_char_pieces)
        }
        texts = ["".join(rng.choices("aaabbb ?", k=n % 30)) for n in range(120)]
        assert_matches_sentencepiece(
            PieceVocabulary(build_model_proto(scores, kind)), texts
        )


def test_unigram_segmentation_differs_from_bpe_but_round_trips(spark, vocabulary):
    (encoded,) = PieceEncoder(load_vocabulary(spark, segmentation="unigram")).encode(
        pa.array(TEXTS)
    )
    assert encoded.to_pylist() != vocabulary.processor.encode(TEXTS)
    assert PieceDecoder(vocabulary).decode(encoded).to_pylist() == TEXTS


def test_counts_encodes_and_decodes_edge_case_and_duplicate_rows(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 200_000), "a▁b"]
    df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens", "token_ids", "decoded_text"
    )
    expected = vocabulary.processor.encode([text or "" for text in texts])
    encoded = encode_and_check(df, vocabulary).toArrow().sort_by("doc_id").to_pydict()
    assert encoded["token_ids"] == expected
    assert encoded["round_trip"] == [True] * (len(texts) - 1) + [False]
    assert values(count_tokens(df, vocabulary), "n_tokens") == encoded["n_tokens"]
    for operator in (count_tokens, encode_and_check):
        assert_rows_equal(operator(df.limit(0), vocabulary), [])


def test_decodes_special_and_invalid_token_ids(spark, vocabulary):
    bos_id, word_id, byte_id = map(
        vocabulary.processor.piece_to_id, ("<s>", "▁word", "<0xFF>")
    )
    id_lists = [
        None,
        [],
        [bos_id, word_id, word_id],
        [word_id, None, -1, 10**6],
        [byte_id],
    ]
    df = make_df(spark, "doc_id long, token_ids array<int>", enumerate(id_lists))
    decoded = values(decode_texts(df, vocabulary), "decoded_text")
    assert decoded == ["", "", "word word", "word ⁇  ⁇  ⁇ ", "�"]


def test_rejects_word_level_model():
    with pytest.raises(InputError, match="only unigram and byte-pair"):
        PieceVocabulary(build_model_proto({"a": -1}, WORD))
