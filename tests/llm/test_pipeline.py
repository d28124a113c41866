import pytest

import corpus_pipeline
from piecework.llm.queries import load_default_tokenizer
from piecework.llm.tokenizer import decode
from piecework.sources.scratch import materialize
from tests.llm.support import (
    assert_columns_preserved,
    generate_labelled_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_clean_text(seed, num_words):
    return generate_text(seed, num_words, vocabulary=400)


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    rows = [(doc_id, text, "en", None, text and len(text)) for doc_id, text in docs]
    tables = {
        "documents": with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)),
        "labels": create_df(spark, "doc_id long, quality int", list(enumerate(labels))),
        "benchmark": create_df(
            spark, "item_id long, text string", list(enumerate(benchmark_items))
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(600))
    original = generate_clean_text("original", 3000)
    passage = generate_clean_text("passage", 60)
    item = generate_clean_text("item", 20)
    injected_docs = {
        1000: original,
        1001: f"{original} w1",
        1002: f"{generate_clean_text(1, 40)} {passage}",
        1003: f"{passage} {generate_clean_text(2, 70)}",
        1004: passage,
        1005: f"{generate_clean_text(3, 80)} {item}",
        1006: f"{generate_clean_text(4, 900)} {item}",
        None: generate_clean_text(5, 80),
    }
    rows = [*enumerate(texts), *injected_docs.items(), (1, texts[1])]
    data_dir = write_tables(spark, tmp_path, rows, labels, [item])
    dropped_ids_by_stage = [
        {n for n, label in enumerate(labels) if not label},
        {1001},
        {1004},
        {1005},
    ]

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = dict(rows)
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        remaining_rows = docs_df.collect()
        assert docs_df.dtypes == source_df.dtypes and {
            row.doc_id for row in remaining_rows
        } == set(expected)
        assert all(row.n_chars == len(row.text) for row in remaining_rows)
        assert_columns_preserved(remaining_rows[0])

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_rows = decode(encoded_df, load_default_tokenizer(spark)).collect()
    assert {row.doc_id: row.decoded for row in decoded_rows} == expected | {
        1003: generate_clean_text(2, 70)
    }
    assert len(decoded_rows) == len(expected) and all(
        row.round_trips for row in decoded_rows
    )


@pytest.mark.parametrize(
    "rows, tokens", [([], []), ([(2, None), (2, None), (3, " ")], [(2, [])])]
)
def test_pipeline_handles_empty_or_blank_input(spark, tmp_path, rows, tokens):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, rows, [], [])
    )
    assert [(row.doc_id, row.token_ids) for row in result_df.collect()] == tokens
