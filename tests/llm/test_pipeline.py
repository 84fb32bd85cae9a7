"""End-to-end pipeline tests with cases injected into the sample documents. The credential is fake."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from playmart.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from playmart.sources.scratch import materialize
from tests.llm.made_up import read_column_by_key, generate_words, with_clashing_columns


def test_drops_or_redacts_injected_cases_and_keeps_clean_documents(
    spark, sample_dir, tmp_path
):
    clean_text = " ".join(generate_words(0, 300))
    benchmark_text = max(
        read_column_by_key(sample_dir, "benchmark", "item_id", "text").values(), key=len
    )
    expected_by_input = {
        clean_text: clean_text,
        f"{clean_text} and a little more": None,
        "you stupid worthless idiot, you pathetic moron": None,
        f"as the exam says: {benchmark_text}": None,
        "the password: hunter2hunter2 opens it": "the [ASSIGN] opens it",
    }
    injected_docs = pa.table(
        {
            "doc_id": range(10**6, 10**6 + len(expected_by_input)),
            "text": list(expected_by_input),
        }
    )
    for name in ("documents", "labels", "benchmark"):
        tables = [
            pq.read_table(f"{sample_dir}/{name}.parquet"),
            *([injected_docs] if name == "documents" else []),
        ]
        pq.write_table(
            pa.concat_tables(tables, promote_options="default"),
            tmp_path / f"{name}.parquet",
        )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    decoded = {row.doc_id: tokenizer.decode(row.ids) for row in rows}
    assert [
        decoded.get(doc_id) for doc_id in injected_docs["doc_id"].to_pylist()
    ] == list(expected_by_input.values())
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)
    assert 700 < len(decoded) == len(rows) < 900


@pytest.mark.parametrize("filled", [True, False], ids=["odd rows", "no rows"])
def test_stages_preserve_schema_and_handle_edge_case_input(spark, sample_dir, filled):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, " ".join(generate_words(1, 100_000))),
    ]
    schema = read_table(spark, sample_dir, "documents").schema
    docs_df = with_clashing_columns(
        spark.createDataFrame(
            [(*row, None, None, None) for row in rows if filled], schema
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, sample_dir)
        )
        assert docs_df.dtypes == input_dtypes
    output_doc_ids = [
        row.doc_id
        for row in corpus_pipeline.as_token_ids(spark, docs_df, sample_dir)
        .orderBy("doc_id")
        .collect()
    ]
    assert output_doc_ids == ([None, 1, 2, 3, 4] if filled else [])
