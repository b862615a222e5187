"""Queries that run each operator on a full table with production settings.

``data_dir`` is a directory containing the ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` tables, each stored as ``NAME.parquet``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.llm import (
    captures,
    chat_trees,
    decontamination,
    language,
    packing,
    pseudo_likelihood,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from munipanel.llm.tasks import MEGABYTE, text_bytes
from munipanel.sources.files import Location
from munipanel.sources.scratch import materialize, create_scratch_folder

SHARDS = 40

# DuckDB equivalents of the queries that can be expressed in SQL, each named after its query.
SQL_FOLDER = Path(__file__).with_name("sql")

# A Parquet file up to this size usually has a single row group, so only one task can read it.
_SPLIT_BYTES = 128 * MEGABYTE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it has only a few small files."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(docs.inputFiles())
    table_path = Location(spark, data_dir) / "documents.parquet"
    needs_repartition = (
        num_files < num_cores and table_path.size() <= num_files * _SPLIT_BYTES
    )
    return docs.repartition(num_cores, "doc_id") if needs_repartition else docs


def is_held_out() -> Column:
    """Return a predicate for the quarter of documents held out from language ID training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and assemble captures with payload digests."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)

    def summarize_payload(payload: Column) -> Column:
        size = F.length(payload).cast("long").alias("payload_bytes")
        return F.struct(size, F.sha2(payload, 256).alias("payload_digest"))

    def extract_page_id(fields: Column) -> Column:
        return warc.extract_header(fields.cast("string"), "Page-ID").cast("long")

    return captures.assemble_captures(
        warc.read_records(spark, archive_dir), summarize_payload
    ).select(
        extract_page_id(F.get("metadata", 0)["body"]).alias("page_id"),
        "payload.*",
        "response.record_type",
        extract_page_id(F.col("original.warc_headers")).alias("refers_to"),
        "response.target_uri",
        warc.extract_header(F.get("requests", 0)["http_headers"], "Host").alias(
            "request_host"
        ),
        "http_status",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default policy to each document's materialized quality metrics and failure bits."""
    results = quality.apply_policy(_materialize_ledger(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        *dict.fromkeys([*leading_cols, "base_failed", "kept", *results.columns])
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each quality rule rejects, in total and exclusively, per policy."""
    return quality.compute_ablations(_materialize_ledger(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes learned from the training split."""
    docs = read_documents(spark, data_dir)
    predictions = language.predict_language(
        docs, language.learn_prototypes(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    docs = read_documents(spark, data_dir)
    return packing.pack(docs, content=lambda ids: F.crc32(ids).alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by bytes, tokens and rows."""
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    return sharding.assign_shards(
        read_documents(spark, data_dir), SHARDS, carry=[checksum]
    ).select(
        "doc_id",
        "size",
        "carried.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all documents and score each by masked pseudo-likelihood."""
    docs = read_documents(spark, data_dir)
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 10% of its characters edited."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.score_contamination(
        read_documents(spark, data_dir), benchmark
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document toxicity with a classifier chain that first predicts insult and contempt."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    chain = toxicity.train_chain(
        docs, labels, toxicity.weak_labels_from_lexicon("toxic")
    )
    return toxicity.classify(docs, chain).select(
        "doc_id",
        "toxic",
        "toxic_probability",
        "insult_probability",
        "contempt_probability",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Materialize conversations as prefix trees and compute digests of their turns and loss text."""
    return chat_trees.compute_digests(materialize(chat_trees.build_prefix_trees(turns)))


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger_dir = f"{create_scratch_folder(spark, 'ledger')}/entries"
    return quality.write_ledger(read_documents(spark, data_dir), ledger_dir)
