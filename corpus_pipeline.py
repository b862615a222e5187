"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage is written as Parquet to the shared directory and read back by the next, so losing an
executor only reruns its active tasks. All stages but the last are filters that preserve the input
schema and values. No stage truncates long texts, and every stage returns an empty DataFrame for
empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.llm import decontamination, language, packing, quality, simhash
from munipanel.llm.queries import read_documents, read_table
from munipanel.session import start_session
from munipanel.sources.scratch import StagedResult


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts.

    Only the text is evaluated, so duplicate rows and rows with a null id get no special handling.
    """
    return quality.filter_by_policy(docs)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the language prototypes trained on ``docs``.

    All labelled rows are used for training, and held-out scores set the similarity thresholds. Null
    texts and texts without letters are dropped, and duplicate rows get the same result. A null
    ``lang`` only excludes a document from training. If no language can be learned, all rows are kept.
    """
    prototypes, thresholds = language.learn_with_thresholds(docs)
    return language.filter_by_language_score(docs, prototypes, thresholds=thresholds)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Ties on id are broken by text, and rows with a null id
    are always kept.
    """
    return simhash.deduplicate_documents(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, based only on their text.

    Null and empty texts never match, and an empty benchmark drops nothing.
    """
    return decontamination.keep_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, checksum and packed position.

    A null or empty text yields only the end token. Duplicate rows are packed separately, chunks of
    equal length are ordered by id, and other columns of ``docs`` are dropped.
    """
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_documents(spark, sf_dir)
    current_result = None
    for _, stage_fn in STAGES:
        previous_result = current_result
        current_result = StagedResult(stage_fn(spark, docs, sf_dir))
        docs = current_result.rows
        if previous_result:
            previous_result.close()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the padded training sequences")
    options = parser.parse_args()
    packing.build_sequences(run(start_session(), options.data_dir)).write.parquet(
        options.output
    )
