"""Tests for token files against the tokenizers library, and for their Stream VByte encoding."""

from __future__ import annotations

import json
from collections import Counter
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import queries, stream_vbyte
from playmart.llm.byte_pairs import CachedWordTokenizer
from playmart.llm.token_files import (
    RANKS_FILE,
    read_token_files,
    unpack_file,
    write_token_files,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_document_texts,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"a'!.1éßЖ×\xad \n\t\xa0\x1c\x85᠎　",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.tokenizer_file(queries.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise(tokenizer_file) -> CachedWordTokenizer:
    return CachedWordTokenizer(Path(tokenizer_file).read_text())


def test_stream_vbyte_writes_control_bytes_before_data_bytes():
    assert (
        stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 255])).hex()
        == "e400" + "010001000001ffffffffff"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_cached_word_tokenizer_matches_reference(wordwise, ids_of, texts):
    assert [ids.tolist() for ids in wordwise.encode(texts)] == list(map(ids_of, texts))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (ids,) = CachedWordTokenizer(json.dumps(spec)).encode(["one\ntwo"])
    assert ids.tolist() == Tokenizer.from_str(json.dumps(spec)).encode("one\ntwo").ids


def test_rows_round_trip_in_order_through_independently_readable_files(
    spark, tmp_path, tokenizer_file, ids_of
):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS, -5),
        *[(50, "twice")] * 2,
    ]
    rows += [
        (100 + seed, " ".join(generate_words(seed, seed, 50))) for seed in range(150)
    ]
    rows += [
        (2**63 - 2, " ".join(generate_words(0, 100_000, 50))),
        (2**63 - 1, "greatest"),
    ]
    docs_df = with_clashing_columns(documents(spark, reversed(rows)))
    write_token_files(
        docs_df,
        str(tmp_path / "a [b] 100%"),
        tokenizer_file,
        end_id=70_000,
        file_tokens=4000,
    )

    sequences = [[*ids_of(text), 70_000] for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    (output_dir,) = tmp_path.iterdir()
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    ids_by_rank = np.fromfile(output_dir / RANKS_FILE, "<u4")
    counts = Counter(token for ids in sequences for token in ids)
    assert ids_by_rank.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    file_contents = [path.read_bytes() for path in sorted(output_dir.glob("part-*"))]
    assert (
        len(file_contents) > 5 and sum(map(len, file_contents)) < 1.3 * counts.total()
    )
    batches = [
        batch
        for content in file_contents
        for batch in unpack_file(content, ids_by_rank)
    ]
    assert [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ] == expected
    with pytest.raises(ValueError, match="bytes instead of"):
        list(unpack_file(file_contents[0][:-1], ids_by_rank))


def test_empty_input_round_trips_and_overwrite_is_rejected(
    spark, tmp_path, tokenizer_file
):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_file)


def test_token_files_report_has_offset_and_checksum_per_document(
    compiled, sample_dir, ids_of
):
    expected, offset = [], 0
    for doc_id, text in sorted(read_document_texts(sample_dir).items()):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_files(compiled, sample_dir), expected)
