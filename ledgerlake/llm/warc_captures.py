"""Group WARC records into captures, with one nested row per transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    md5,
    min_by,
    pmod,
    struct,
    transform,
    unhex,
    when,
)

from ledgerlake.execution import materialize
from ledgerlake.operators.skew import (
    salted_join,
    compute_salt,
    salt_bitmap_agg,
    broadcast_or_salted_join,
)

# Record types that can be the primary record of a capture.
RESPONSE_TYPES = ("response", "revisit", "resource")

ROLES = ("reply", "request", "metadata")
PAYLOAD_FIELDS = ("payload", "payload_bytes", "payload_digest")


def assemble_captures(records: DataFrame, max_nested: int = 1000) -> DataFrame:
    """Group the output of ``read_records`` into captures by joining on concurrent-to ids.

    Returns the ``response`` (or revisit or resource) as a struct, the MD5 of its record id as
    ``capture_id``, and arrays of its ``requests`` and ``metadata``. Each struct has all columns of
    ``records``, so drop unneeded columns first. A capture can span archives, references can point
    in either direction, and a metadata record may reference only the request.

    A record that matches several captures prefers one it references directly, with ties broken by
    the lowest ``capture_id``. An unmatched record forms a capture with a null ``response``. Records
    are deduplicated by id, those without an id are kept separate, and other types such as warcinfo
    are dropped.

    Each capture is a single row with ``part`` zero, unless it has more than ``max_nested`` request
    and metadata records. In that case they are split into parts of about that size.
    """
    capture_records = materialize(_select_capture_records(records))
    referenced_ids = transform(
        coalesce("record.concurrent_to", array()), _hash_record_id
    )
    join_keys = array_prepend(referenced_ids, col("id"))
    links = capture_records.select(
        "id", "role", compute_salt("id"), explode(join_keys).alias("name")
    )
    responses, requests, metadata = (
        links.filter(col("role") == role) for role in ROLES
    )

    candidates = responses.select("name", col("id").alias("capture_id"))
    assignments = materialize(_assign_captures(requests, candidates))
    candidates = candidates.union(assignments.select("id", "capture_id"))
    assignments = materialize(
        assignments.union(_assign_captures(metadata, candidates)).select(
            "*", compute_salt("id")
        )
    )

    part_counts = assignments.groupBy("capture_id").agg(
        ceil(count("*") / max_nested), salt_bitmap_agg()
    )
    oversized = materialize(
        part_counts.toDF("capture_id", "parts", "lanes").filter(col("parts") > 1)
    )
    assignments = broadcast_or_salted_join(assignments, oversized, ["capture_id"])
    part = coalesce(pmod(F.hash("id"), "parts"), lit(0)).alias("part")
    return (
        capture_records.join(assignments, ["id", "role"], "left")
        .groupBy(coalesce("capture_id", "id").alias("capture_id"), part)
        .agg(
            get(_collect_records_by_role("reply"), 0).alias("response"),
            _collect_records_by_role("request").alias("requests"),
            _collect_records_by_role("metadata").alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Populate each revisit's payload and ``original_metadata`` from the response it references.

    Both are null if that response is missing from ``captures``. Other captures keep their payload
    and get a null ``original_metadata``.
    """
    is_revisit = col("response.record_type") == "revisit"
    # Non-revisits use their own id as the join key to avoid skew on null keys.
    join_key = coalesce(
        when(is_revisit, _hash_record_id(col("response.refers_to"))), "capture_id"
    )
    columns = ["capture_id", "part", "response", "requests", "metadata"]
    keyed_captures = materialize(
        captures.select(*columns, join_key.alias("target"), compute_salt("capture_id"))
    )
    revisit_targets = (
        keyed_captures.filter(is_revisit).groupBy("target").agg(salt_bitmap_agg())
    )
    originals = keyed_captures.filter(~is_revisit).select(
        "target",
        col("response").alias("original"),
        col("metadata").alias("original_metadata"),
    )
    resolved_response = col("response")
    for field in set(PAYLOAD_FIELDS).intersection(
        keyed_captures.select("response.*").columns
    ):
        resolved_response = resolved_response.withField(field, col("original")[field])
    return (
        broadcast_or_salted_join(
            keyed_captures,
            materialize(originals.join(revisit_targets, "target")),
            ["target"],
        )
        .withColumn(
            "response", when(is_revisit, resolved_response).otherwise(col("response"))
        )
        .withColumn("original_metadata", when(is_revisit, col("original_metadata")))
        .select(*columns, "original_metadata")
    )


def _select_capture_records(records: DataFrame) -> DataFrame:
    """Filter to capture record types and deduplicate by id and role, keeping the first record."""
    id_hash = _hash_record_id(
        coalesce("record_id", concat_ws("#", "archive", "position"))
    )
    role = when(col("record_type").isin(*RESPONSE_TYPES), "reply").otherwise(
        col("record_type")
    )
    return (
        records.select(
            id_hash.alias("id"), role.alias("role"), struct("*").alias("record")
        )
        .filter(col("role").isin(*ROLES))
        .groupBy("id", "role")
        .agg(
            min_by("record", struct("record.archive", "record.position")).alias(
                "record"
            )
        )
    )


def _assign_captures(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each record to a capture by matching its own and referenced ids to ``candidates``."""
    # Keep one candidate per join key so that frequently referenced ids do not cause join fan-out.
    priority = struct(
        (col("name") != col("capture_id")).alias("is_cited"), "capture_id"
    )
    capture_lookup = (
        candidates.select("name", priority.alias("claim"))
        .unionByName(links.select("name", "lane"), allowMissingColumns=True)
        .groupBy("name")
        .agg(F.min("claim").alias("claim"), salt_bitmap_agg())
        .dropna()
    )
    return (
        salted_join(links, capture_lookup, ["name"])
        .groupBy("id", "role")
        .agg(coalesce(F.min("claim")["capture_id"], "id").alias("capture_id"))
    )


def _collect_records_by_role(role: str) -> Column:
    """Collect the records with the given role into an array sorted by record id."""
    records = collect_list(when(col("role") == role, col("record")))
    return array_sort(
        records, lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1)
    )


def _hash_record_id(record_id: Column) -> Column:
    """Hash a record id to the 16-byte key used in all joins."""
    return unhex(md5(record_id))
