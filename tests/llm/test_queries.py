"""Tests for the predefined queries, run against the sample tables."""

import zlib

import duckdb
import numpy as np
import pytest

from munipanel.llm import queries
from munipanel.queries.statements import load_statement
from tests.compare import DUCKDB_TO_SPARK_TYPES, assert_rows_equal
from tests.llm.test_packing import reference_tokenizer
from tests.llm.test_simhash import (
    UINT64_MASK,
    reference_fingerprint,
    brute_force_groups,
)


def sql(data_dir, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement)


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(sql(small_dir, "SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize("query", [queries.warc_round_trip, queries.quality_verdicts])
def test_query_matches_reference_sql(spark, medium_dir, query):
    actual_df = query(spark, medium_dir)
    expected = sql(medium_dir, load_statement(query.__name__, [queries.SQL_FOLDER]))
    expected_dtypes = [
        (name, DUCKDB_TO_SPARK_TYPES[str(dtype)])
        for name, dtype, *_ in expected.description
    ]
    assert actual_df.dtypes == expected_dtypes
    assert_rows_equal(actual_df, expected.fetchall())


def test_ablations_cover_all_documents(spark, small_dir, texts):
    report = queries.quality_rule_ablations(spark, small_dir).collect()
    assert {row.n_documents for row in report} == {len(texts)}


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(sql(medium_dir, "SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_packed_chunk_checksums_match_token_ids(spark, small_dir, texts):
    tokenize, expected = reference_tokenizer(), []
    for doc_id, text in texts.items():
        ids = np.array([*tokenize(text), 2], dtype="<u4")
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert_rows_equal(
        queries.packed_pieces(spark, small_dir).drop("sequence_id", "offset"), expected
    )


def test_simhash_groups_match_brute_force(spark, small_dir, texts):
    groups = brute_force_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts.items()], 2
    )
    expected = [
        (doc_id, f"{fingerprint & UINT64_MASK:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_rows_equal(queries.simhash_groups(spark, small_dir), expected)


def test_shards_are_balanced_by_byte_size(spark, medium_dir):
    rows = queries.balanced_shards(spark, medium_dir).collect()
    source_rows = sql(
        medium_dir, "SELECT doc_id, encode(text) FROM documents"
    ).fetchall()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in source_rows
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 40 and np.allclose(sizes, sizes.mean(), rtol=0.04)


def test_every_token_is_scored(spark, small_dir, texts):
    scores = queries.pseudo_likelihood_scores(spark, small_dir).filter(
        "pseudo_log_likelihood < 0"
    )
    expected = [(doc_id, len(text.encode().split())) for doc_id, text in texts.items()]
    assert_rows_equal(scores.select("doc_id", "n_tokens"), expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    contains_item = (
        "EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text)))"
    )
    expected = sql(
        medium_dir, f"SELECT doc_id, {contains_item} FROM documents d"
    ).fetchall()
    actual_df = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert any(flag for _, flag in expected)
    assert_rows_equal(actual_df, expected)


def test_detects_toxicity_in_unlabelled_documents(spark, medium_dir):
    contains_insult = "regexp_matches(lower(text), 'idiot|moron|loser|stupid|scum|trash|pathetic|clown')"
    unlabelled_sql = f"SELECT doc_id, {contains_insult} FROM documents ANTI JOIN labels USING (doc_id)"
    expected = sql(medium_dir, f"{unlabelled_sql} WHERE lang = 'en'").fetchall()
    predictions = dict(
        queries.toxicity_predictions(spark, medium_dir)["doc_id", "toxic"].collect()
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_toxic in expected if is_toxic])
        > 0.9
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_toxic in expected if not is_toxic])
        < 0.02
    )
