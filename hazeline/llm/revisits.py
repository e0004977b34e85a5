"""Resolve a web archive's not-modified revisit records to their original responses.

When a server returns "304 Not Modified", a crawler stores only that response. The page content
comes from the latest earlier full response for the same URL, provided the cache validators match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.http_fields import (
    canonicalize_url,
    merge_headers,
    parse_headers,
    parse_status_code,
    validators_match,
)
from hazeline.operators.skew import find_skewed_keys, salted_join
from hazeline.workspace import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
OK, NOT_MODIFIED = 200, 304


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Return one row per not-modified record, with its reconstructed payload and headers.

    ``records`` has the WARC fields ``record_id``, ``record_type``, ``url``, ``captured_at`` (a
    timestamp), ``profile`` and ``truncated`` (null if complete), the ``http_head`` (status line and
    headers) and the ``payload``. Other columns are ignored. A record is not-modified if its status
    is 304 or it is a revisit with the server-not-modified profile. Its original is the latest
    strictly earlier, complete response with status 200 for the same canonical URL. Ties are broken
    by the largest id.

    The result has ``record_id``, ``url``, ``canonical_url``, ``captured_at``, ``outcome``,
    ``original_id``, ``original_at``, the merged ``headers`` and the ``payload``. The outcome is

    - ``resolved`` if the validators match,
    - ``unverified`` if there are no validators to compare; headers and payload are still returned,
    - ``mismatch`` if the validators differ; headers and payload are null,
    - ``no_original`` if no original is found, or the record's URL or timestamp is null.

    Duplicate revisits produce duplicate rows; duplicate responses are deduplicated.
    """
    status = parse_status_code(F.col("http_head"))
    record_type = F.lower("record_type")
    is_full_response = (
        (record_type == "response") & (status == OK) & F.col("truncated").isNull()
    )
    has_not_modified_profile = (record_type == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    records = records.withColumn("canonical_url", canonicalize_url(F.col("url")))
    responses = records.filter(is_full_response & F.col("url").isNotNull()).dropna(
        subset="captured_at"
    )
    revisits = records.filter(
        has_not_modified_profile | (status == NOT_MODIFIED)
    ).select("record_id", "url", "canonical_url", "captured_at", "http_head")
    revisits = materialize(revisits, "revisits")

    original_times = materialize(
        _as_of_join_responses(revisits, responses, slice_seconds), "original-times"
    )
    keyed_revisits = materialize(
        revisits.join(original_times, ["canonical_url", "captured_at"], "left"), "dated"
    )
    originals = responses.groupBy(
        "canonical_url", F.col("captured_at").alias("original_at")
    ).agg(F.max(F.struct("record_id", "http_head", "payload")).alias("original"))
    skewed_keys = find_skewed_keys(keyed_revisits, ["canonical_url", "original_at"])
    return _reconstruct_responses(
        salted_join(
            keyed_revisits, originals, skewed_keys, spread_by="record_id", how="left"
        )
    )


def _as_of_join_responses(
    revisits: DataFrame, responses: DataFrame, slice_seconds: int
) -> DataFrame:
    """Map each URL and capture timestamp to the timestamp of the latest earlier response.

    To avoid skew, no window partition holds all captures of a hot URL. One window runs over the
    distinct timestamps in a time slice, and another forward-fills the latest response timestamp
    across slices.
    """
    keys = ("canonical_url", "captured_at")
    capture_times = (
        responses.select(*keys, F.col("captured_at").alias("full_at"))
        .unionByName(revisits.select(*keys).dropna(), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("full_at").alias("full_at"))
        .withColumn("slice", F.floor(F.unix_timestamp("captured_at") / slice_seconds))
    )
    capture_times = materialize(capture_times, "instants")
    preceding_rows = (Window.unboundedPreceding, -1)
    cross_slice_window = (
        Window.partitionBy("canonical_url")
        .orderBy("slice")
        .rowsBetween(*preceding_rows)
    )
    in_slice_window = Window.partitionBy("canonical_url", "slice").orderBy(
        "captured_at"
    )
    latest_before_slice = (
        capture_times.groupBy("canonical_url", "slice")
        .agg(F.max("full_at").alias("full_at"))
        .select(
            "canonical_url",
            "slice",
            F.max("full_at").over(cross_slice_window).alias("carried_at"),
        )
    )
    original_at = F.coalesce(
        F.max("full_at").over(in_slice_window.rowsBetween(*preceding_rows)),
        "carried_at",
    )
    joined = capture_times.join(latest_before_slice, ["canonical_url", "slice"])
    return joined.select(*keys, original_at.alias("original_at")).dropna()


def _reconstruct_responses(joined_revisits: DataFrame) -> DataFrame:
    original_headers = F.col("stored")
    revisit_headers = F.col("update")
    is_match = F.col("agree")
    outcome = (
        F.when(F.col("original_at").isNull(), "no_original")
        .when(is_match.isNull(), "unverified")
        .when(is_match, "resolved")
        .otherwise("mismatch")
    )
    is_usable = F.col("outcome").isin("resolved", "unverified")
    return (
        joined_revisits.withColumn("stored", parse_headers(F.col("original.http_head")))
        .withColumn("update", parse_headers(F.col("http_head")))
        .withColumn("agree", validators_match(original_headers, revisit_headers))
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "outcome",
            F.col("original.record_id").alias("original_id"),
            "original_at",
            F.when(is_usable, merge_headers(original_headers, revisit_headers)).alias(
                "headers"
            ),
            F.when(is_usable, F.col("original.payload")).alias("payload"),
        )
    )
