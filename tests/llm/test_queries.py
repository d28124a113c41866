"""Check query results on the test datasets against reference SQL or an independent implementation."""

import html
import os
import re
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from piecework.llm import queries
from tests.llm import brute_force
from tests.llm.support import collect_sorted
from tests.support import DUCKDB_TO_SPARK_TYPES, assert_same_rows, get_test_data_dir


def column(table_name, column_name, scale="sf0.01"):
    """Return a column's values keyed by ID (the table's first column)."""
    table = pq.read_table(f"{get_test_data_dir(scale)}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "url_verdicts", "licence_findings", "quality_verdicts"],
)
def test_sql_defined_columns_match_reference_sql(spark, name):
    connection = duckdb.connect()
    data_dir = get_test_data_dir("sf0.01")
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.result_sql(name))
    actual_df = getattr(queries, name)(spark, data_dir)
    expected_types = [DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert actual_df.dtypes[: len(expected_types)] == list(
        zip(expected.columns, expected_types)
    )
    assert_same_rows(actual_df.select(expected.columns), expected.fetchall())


def test_shards_contain_every_document(spark):
    texts = {
        doc_id: text.encode() for doc_id, text in column("documents", "text").items()
    }
    actual_df = queries.shard_assignments(spark, get_test_data_dir("sf0.01")).drop(
        "shard", "slot"
    )
    assert_same_rows(
        actual_df,
        [(doc_id, len(t) + 1, crc32(t), "rows", None) for doc_id, t in texts.items()],
    )


def test_main_text_matches_article_element(spark):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    articles = {
        page_id: extract_article(page)
        for page_id, page in column("pages", "html").items()
    }
    expected = [(page_id, text, len(text)) for page_id, text in articles.items()]
    assert_same_rows(
        queries.main_texts(spark, get_test_data_dir("sf0.01")).drop("url"), expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = column("documents", "text", "sf0.001")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    roots = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, get_test_data_dir("sf0.001")), expected
    )


def test_repeated_passages_match_brute_force(spark):
    positions = brute_force.find_repeated_word_positions(
        column("documents", "text", "sf0.001").items(), 50
    )
    actual_df = queries.repeated_passages(spark, get_test_data_dir("sf0.001"))
    expected = [
        (doc_id, len(repeated), len(removed))
        for doc_id, (repeated, removed) in positions.items()
    ]
    assert_same_rows(
        actual_df.select("doc_id", "n_repeated_words", "n_removed_words"), expected
    )


def test_token_digests_match_sentencepiece(spark):
    processor = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encoded = {
        doc_id: processor.encode(text)
        for doc_id, text in column("documents", "text").items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(
        queries.token_digests(spark, get_test_data_dir("sf0.01")), expected
    )


def test_held_out_labels_are_excluded_from_training_and_predicted_accurately(spark):
    rows = collect_sorted(queries.quality_scores(spark, get_test_data_dir("sf0.01")))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(
            spark, get_test_data_dir("sf0.01")
        ).collect()
    }
    labels_by_id = column("labels", "quality")
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    assert training_ids == set(labels_by_id) - {row.doc_id for row in held_out_rows}
    assert sum(
        row.predicted == labels_by_id[row.doc_id] for row in held_out_rows
    ) > 0.95 * len(held_out_rows)
