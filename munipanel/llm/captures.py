"""Assemble WARC records into one nested row per capture.

A capture is a response, revisit or resource record plus its companion request and metadata records.
They are linked by WARC-Concurrent-To, which crawlers write in either direction and sometimes chain,
and they may span files. The links are therefore traversed as an undirected graph starting from the
responses, using joins on record ids only.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.warc import extract_header
from munipanel.operators.frames import union_by_name
from munipanel.operators.joins import LookupTable
from munipanel.sources.scratch import StagedResult, materialize

RESPONSE_TYPES = ["response", "revisit", "resource"]
COMPANION_TYPES = ["request", "metadata"]

# Approximate limit on the number of request and metadata records nested in one row.
COMPANIONS_PER_ROW = 1000

_HEADER_COLUMNS = [
    "record_id",
    "record_type",
    "captured_at",
    "target_uri",
    "warc_headers",
    "http_headers",
]


def assemble_captures(
    records: DataFrame, content: Callable[[Column], Column] = lambda payload: payload
) -> DataFrame:
    """Group the output of ``warc.read_records`` into nested rows by capture.

    capture_id: the id of ``response``, a struct of its type, timestamp, target URI and headers.
    http_status, content_type: parsed from the response's HTTP headers.
    requests, metadata: the companion records, each with its ``body``, sorted by id.
    original: for a revisit, the response it refers to.
    payload: the response's payload, or the original's; null if the original isn't in ``records``.

    ``content`` transforms a payload, for example into its text or digest. It is applied before any
    shuffle and once per stored payload, regardless of the number of revisits.

    Records are deduplicated by id, and a missing id is derived from the archive and offset. Each
    companion is assigned to the response fewest hops away, with ties broken by smallest id. An
    orphaned companion becomes its own capture with a null response. Other record types are dropped.
    A capture with more than ``COMPANIONS_PER_ROW`` companions is split into rows numbered by
    ``part``. Empty input returns no rows.
    """
    record_type = F.col("record_type")
    is_response = record_type.isin(RESPONSE_TYPES)
    is_companion = record_type.isin(COMPANION_TYPES)
    fallback_id = F.format_string("<%s#%d>", "archive", "offset")
    materialized_df = materialize(
        records.withColumn("record_id", F.coalesce("record_id", fallback_id)).select(
            *_HEADER_COLUMNS,
            "concurrent_to",
            F.when(record_type == "revisit", F.col("refers_to")).alias("refers_to"),
            F.when(is_companion, F.col("payload")).alias("body"),
            F.when(
                is_response & (record_type != "revisit"), content(F.col("payload"))
            ).alias("payload"),
        )
    )
    deduplicated_df = _deduplicate_records(materialized_df)
    responses = _resolve_revisits(deduplicated_df.filter(is_response))
    companions = _nest_companions(
        deduplicated_df.filter(is_companion),
        _resolve_capture_ids(deduplicated_df, is_response),
    )

    http_headers = F.col("response.http_headers")
    status = F.regexp_extract(http_headers, r"^HTTP/\S+ +(\d{3})", 1)
    return responses.join(companions, "capture_id", "full").select(
        "capture_id",
        F.coalesce("part", F.lit(0)).alias("part"),
        "response",
        status.try_cast("int").alias("http_status"),
        extract_header(http_headers, "Content-Type").alias("content_type"),
        F.coalesce("requests", F.array()).alias("requests"),
        F.coalesce("metadata", F.array()).alias("metadata"),
        "original",
        "payload",
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, shuffling full rows only for duplicated ids."""
    counts_df = records.groupBy("record_id").count()
    duplicate_ids = LookupTable(counts_df.filter(F.col("count") > 1), "record_id")
    if duplicate_ids.count == 0:
        return records
    deduplicated_df = materialize(
        duplicate_ids.join(records, "semi").dropDuplicates(["record_id"])
    )
    return duplicate_ids.join(records, "anti").unionByName(deduplicated_df)


def _resolve_revisits(responses: DataFrame) -> DataFrame:
    header_struct = F.struct(*_HEADER_COLUMNS)
    referenced_ids = (
        responses.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    with LookupTable(referenced_ids, "record_id") as referenced_lookup:
        originals_df = referenced_lookup.join(responses, "semi").select(
            F.col("record_id").alias("refers_to"),
            header_struct.alias("original"),
            F.col("payload").alias("original_payload"),
        )
        originals = LookupTable(originals_df, "refers_to")
    has_reference = F.col("refers_to").isNotNull()
    return union_by_name(
        [
            originals.join(responses.filter(has_reference)),
            responses.filter(~has_reference),
        ]
    ).select(
        F.col("record_id").alias("capture_id"),
        header_struct.alias("response"),
        "original",
        F.coalesce("payload", "original_payload").alias("payload"),
    )


def _resolve_capture_ids(records: DataFrame, is_response: Column) -> DataFrame:
    """Map each companion's ``record_id`` to a ``capture_id`` using breadth-first search."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edge_structs = [
        F.struct(F.col(source).alias("record_id"), F.col(target).alias("next"))
        for source, target in (("record_id", "other"), ("other", "record_id"))
    ]

    def drop_incoming_edges(frontier: LookupTable, edges: DataFrame) -> DataFrame:
        unvisited_df = frontier.join(
            edges.select("next", "record_id").toDF("record_id", "from"), "anti"
        )
        return unvisited_df.select("from", "record_id").toDF("record_id", "next")

    roots = records.filter(is_response).select(
        "record_id", F.col("record_id").alias("capture_id")
    )
    with ExitStack() as stack:
        frontier, assignments = stack.enter_context(LookupTable(roots, "record_id")), []
        edges = drop_incoming_edges(
            frontier, directed_edges.select(F.inline(F.array(*edge_structs)))
        )
        while True:
            neighbors = (
                frontier.join(edges, "inner").groupBy("next").agg(F.min("capture_id"))
            )
            frontier = LookupTable(
                neighbors.toDF("record_id", "capture_id"), "record_id"
            )
            assignments.append(frontier.rows)
            remaining_edges = stack.enter_context(
                StagedResult(drop_incoming_edges(frontier, edges))
            )
            if not (remaining_edges.count and frontier.count):
                return union_by_name(assignments)
            edges = remaining_edges.rows


def _nest_companions(companions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Collect ``requests`` and ``metadata`` into one row per ``capture_id`` and ``part``."""
    num_parts = F.ceil(F.count("*") / COMPANIONS_PER_ROW).alias("parts")
    oversized_df = (
        assignments.groupBy("capture_id").agg(num_parts).filter(F.col("parts") > 1)
    )
    assigned_df = companions.join(
        LookupTable(oversized_df, "capture_id").join(assignments), "record_id", "left"
    )

    def collect_records(record_type: str) -> Column:
        record = F.when(
            F.col("record_type") == record_type, F.struct(*_HEADER_COLUMNS, "body")
        )
        return F.sort_array(F.collect_list(record))

    return assigned_df.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id"),
        F.pmod(F.xxhash64("record_id"), "parts").cast("int").alias("part"),
    ).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
