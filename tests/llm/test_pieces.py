import weakref
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from offerhouse.llm.piece_model import parse_model
from offerhouse.llm.pieces import Decoder, Encoder, SentencePieceTokenizer
from offerhouse.llm.queries import piece_round_trip
from offerhouse.llm.tables import PIECE_MODEL, tokenizer_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    make_documents_df,
    generate_words,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
    with_edge_case_rows,
)

TOKENIZER_PATH = Path(tokenizer_path(PIECE_MODEL))
LIBRARY = SentencePieceProcessor(model_file=str(TOKENIZER_PATH))
MODEL = parse_model(TOKENIZER_PATH.read_bytes())
ENCODER, DECODER = Encoder(MODEL), Decoder(MODEL)

CONCATENATED_PIECES = st.lists(st.sampled_from(MODEL.pieces), max_size=8).map("".join)


@given(st.lists(st.text() | st.text("ae nt.=-\r\n") | CONCATENATED_PIECES, max_size=8))
@settings(deadline=None, max_examples=300)
def test_encoding_matches_sentencepiece(texts):
    assert ENCODER.encode_all(
        pa.array(texts, pa.string())
    ).to_pylist() == LIBRARY.encode(texts)


def test_encoding_matches_sentencepiece_for_full_vocabulary_and_tied_scores():
    runs = [
        char * count + suffix
        for char in " =-a"
        for count in range(70)
        for suffix in ("", "x")
    ]
    texts = [*MODEL.pieces, *runs]
    assert ENCODER.encode_all(pa.array(texts)).to_pylist() == LIBRARY.encode(texts)


@given(
    st.lists(st.lists(st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999)))
)
@settings(deadline=None, max_examples=300)
def test_decoding_matches_sentencepiece(id_lists):
    decoded = DECODER.decode_all(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        LIBRARY.decode(ids) if ids else "" for ids in id_lists
    ]


def test_round_trip_handles_edge_cases(spark):
    long_texts = [
        " ".join(generate_words(Random(1), 30_000)),
        "a" * 100_000,
        " " * 10_000,
        "ab" * 20_000,
    ]
    docs = with_edge_case_rows(long_texts)
    tokenizer = SentencePieceTokenizer(spark, TOKENIZER_PATH.as_uri())
    encoded_df = with_conflicting_columns(make_documents_df(spark, docs)).withColumn(
        "ids", tokenizer.encode("text")
    )
    expected = [(doc_id, LIBRARY.encode(text or "")) for doc_id, text in docs]
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", tokenizer.decode("ids")),
        [(doc_id, ids, LIBRARY.decode(ids) if ids else "") for doc_id, ids in expected],
    )
    assert make_documents_df(spark, []).select(tokenizer.round_trip("text")).isEmpty()

    invalid_ids_df = spark.createDataFrame(
        zip([None, [None, 272, None], [-1, 32_000]]), "ids array<int>"
    )
    assert collect_rows(invalid_ids_df.select(tokenizer.decode("ids"))) == [
        (" ⁇  ⁇ ",),
        ("",),
        ("the",),
    ]


def test_sample_digests_match_sentencepiece(spark, sample_export):
    docs = read_sample_rows(sample_export, "documents", "doc_id", "text")
    assert_rows_equal(
        piece_round_trip(spark, sample_export),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(LIBRARY.decode(ids) or ""),
            )
            for doc_id, ids in ((doc_id, LIBRARY.encode(text)) for doc_id, text in docs)
        ],
    )


def test_unreferenced_encoder_is_freed_immediately():
    encoder = Encoder(MODEL)
    encoder.encode_all(pa.array(["a few words to remember"]))
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_rejects_unsupported_model_type():
    # Append a synthetic second trainer spec that overrides the model type to unigram.
    with pytest.raises(ValueError, match="merge type"):
        parse_model(TOKENIZER_PATH.read_bytes() + b"\x12\x02\x18\x01")
