"""Tests for the backtracking encoder against naive BPE merging and the sentencepiece library."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playmart.llm import queries
from playmart.llm.backtracking import BacktrackingEncoder
from playmart.llm.pieces import (
    PieceCodec,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
    parse_model,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_document_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file) -> PieceCodec:
    return PieceCodec(Path(model_file).read_bytes())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 4)),
    st.text("aabbc", max_size=40),
)
def test_backtracking_matches_naive_bpe_including_tied_scores(scores, text):
    tokens = list(text)
    while merge_positions := [
        i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in scores
    ]:
        best_pos = max(merge_positions, key=lambda i: scores[tokens[i] + tokens[i + 1]])
        tokens[best_pos : best_pos + 2] = [tokens[best_pos] + tokens[best_pos + 1]]
    assert BacktrackingEncoder(scores).encode(text) == tokens
    assert BacktrackingEncoder(scores, remembered_pairs=3).encode(text) == tokens


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("ab ▁\n=-.", max_size=80)))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    assert [ids.tolist() for ids in codec.encode(texts)] == [
        library.encode(text, add_eos=True) for text in texts
    ]


def test_encode_matches_sentencepiece_on_vocabulary_sequences(codec, library):
    rng = random.Random(0)
    for _ in range(2000):
        text = library.decode([rng.randrange(259, len(library)) for _ in range(12)])
        assert codec.encode([text], add_end=False)[0].tolist() == library.encode(text)


def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        *library.piece_to_id(
            "▁ ▁▁ ▁a <0x20> <0xE2> <0x96> <0x81> <0xC3> <0xED>".split()
        ),
    ]
    for _ in range(5000):
        ids = [
            rng.choice([*edge_case_ids, rng.randrange(len(library))])
            for _ in range(rng.randrange(7))
        ]
        assert codec.decode(ids) == library.decode(ids), ids


def test_rejects_incompatible_model(model_file):
    spec = parse_model(Path(model_file).read_bytes())
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="spaces"):
        PieceCodec(spec.SerializeToString())


def test_every_row_is_encoded_and_decoded(spark, model_file, library):
    rows = [
        (None, "no id"),
        *[(1, " ".join(generate_words(0, 100_000, 500)))] * 2,
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected = [(doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in encoded]
    for result_df in (
        encode_and_decode(docs_df, model_file),
        decode_pieces(encode_pieces(docs_df, model_file), model_file),
    ):
        assert_same_rows(
            [(row.doc_id, tuple(row.ids), row.decoded) for row in result_df.collect()],
            expected,
        )
    assert (
        decode_pieces(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), model_file)
        .first()
        .decoded
        == ""
    )
    assert encode_and_decode(documents(spark, []), model_file).isEmpty()


def test_round_trip_report_matches_sentencepiece_in_single_pass(
    compiled, sample_dir, library
):
    expected = []
    for doc_id, text in read_document_texts(sample_dir).items():
        ids = library.encode(text, add_eos=True)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), library.decode(ids))
        ]
        expected.append((doc_id, len(ids), *digests))
    report_df = queries.piece_round_trip(compiled, sample_dir)
    plan = get_physical_plan(report_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_same_rows(report_df, expected)
