"""Resolve a crawl's "not modified" revisit records to their original responses.

This is an as-of join on the canonical URL. Responses and revisits are range-partitioned together by URL and time, so
a frequently fetched URL is spread across many tasks. Each partition is seeded with the last response that precedes
it. Payloads are excluded from the join; `with_payloads` adds them afterwards to the rows that need them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    last,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from fleetwear.llm.columns import to_column, bind_once, pack, unpack_columns
from fleetwear.llm.skew import range_partition, salted_join
from fleetwear.llm.warc import get_header_value
from fleetwear.operators.ordering import get_latest_per_key
from fleetwear.sources.scratch import materialize

# Headers that describe the stored payload or are hop-by-hop, which a 304 may not update (RFC 9111, 3.1 and 3.2).
PROTECTED_HEADERS = [
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
]

_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORT_PATTERN = r"^(?:(http://.*):80|(https://.*):443)$"


def canonicalize_url(url: Column | str) -> Column:
    """Lowercase the scheme and host, drop the default port and fragment, and sort the query parameters.

    An empty path becomes `/`. Text that is not a URL is only trimmed, and blank text becomes null.
    """
    trimmed = nullif(trim(to_column(url)), lit(""))
    origin, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    sorted_query = nullif(
        array_join(sort_array(array_remove(split(query, "&"), "")), "&"), lit("")
    )
    base_url = concat(
        regexp_replace(lower(origin), _DEFAULT_PORT_PATTERN, "$1$2"),
        when(path == "", "/").otherwise(path),
    )
    return when(origin != "", concat_ws("?", base_url, sorted_query)).otherwise(trimmed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of `warc.parse_records`, including duplicates.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `fetched_at`; the `response_id`, `response_at`,
    `payload_sha256` and `payload_bytes` of the latest strictly earlier, untruncated 200 response, with ties broken by
    the greatest record id; and an `outcome`:

    - resolved: the validators match, and `headers` contains the response's headers updated with the revisit's;
    - validator_mismatch: the payload digests or ETags differ, or Last-Modified differs when ETags can't be compared;
    - no_validator: none of these three validators is present on both records;
    - no_earlier_response: no such response exists, or the revisit has no URL or timestamp.
    """
    is_full_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    is_not_modified = col("profile").endswith("/server-not-modified") | (
        col("status") == 304
    )
    payload_cols = [
        sha2("payload", 256).alias("payload_sha256"),
        length("payload").cast("long").alias("payload_bytes"),
    ]
    events = records.filter(
        is_full_response | (col("record_type") == "revisit") & is_not_modified
    ).select(
        canonicalize_url("url").alias("canonical_url"),
        "fetched_at",
        (col("record_type") == "response").alias("full"),
        struct(
            "record_id", "url", "fetched_at", "payload_digest", "headers", *payload_cols
        ).alias("own"),
    )
    has_join_keys = col("canonical_url").isNotNull() & col("fetched_at").isNotNull()
    revisits = _with_latest_response(
        materialize(events).filter(has_join_keys | ~col("full"))
    )

    revisit, response = col("own"), col("stored")
    validators_match = _validators_match(revisit, response)
    validator_outcome = bind_once(
        validators_match,
        lambda is_match: when(is_match, "resolved").when(
            ~is_match, "validator_mismatch"
        ),
    )
    outcome = when(response.isNull(), "no_earlier_response").otherwise(
        coalesce(validator_outcome, lit("no_validator"))
    )
    return revisits.withColumn("outcome", outcome).select(
        "own.record_id",
        "own.url",
        "canonical_url",
        "fetched_at",
        "outcome",
        response.record_id.alias("response_id"),
        response.fetched_at.alias("response_at"),
        "stored.payload_sha256",
        "stored.payload_bytes",
        when(
            col("outcome") == "resolved",
            _merge_headers(response.headers, revisit.headers),
        ).alias("headers"),
    )


def with_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Add the original response's `payload` to each resolved row from `resolve_revisits`. Other rows get null."""
    payloads = records.filter("record_type = 'response'").select(
        sha2("payload", 256).alias("digest"), "payload"
    )
    packed = pack(
        revisits, digest=when(col("outcome") == "resolved", col("payload_sha256"))
    )
    joined = salted_join(
        packed, get_latest_per_key(payloads, ["digest"], ["digest"]), ["digest"], "row"
    )
    return unpack_columns(joined, payload=col("payload"))


def _with_latest_response(events: DataFrame) -> DataFrame:
    """Return the revisits with the latest preceding response as `stored`. On equal timestamps, revisits sort first."""
    sort_cols = ["canonical_url", "fetched_at", "full", "own"]
    # A unique row id allows a partition boundary to fall within a run of duplicate rows.
    with_row_ids = events.withColumn("position", monotonically_increasing_id())
    partitioned = range_partition(with_row_ids, *sort_cols, "position").drop("position")
    last_per_range = partitioned.groupBy("range").agg(
        F.max(when(col("full"), struct(*sort_cols))).alias("last")
    )
    preceding_response = F.max("last").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        last_per_range.select("range", preceding_response.alias("last"))
        .filter("last.full")
        .select("range", "last.*")
    )
    as_of_window = (
        Window.partitionBy("range", "canonical_url")
        .orderBy(*sort_cols[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_response = last(when(col("full"), col("own")), ignorenulls=True).over(
        as_of_window
    )
    return (
        partitioned.unionByName(seed_rows)
        .withColumn("stored", latest_response)
        .filter(~col("full"))
    )


def _validators_match(revisit: Column, response: Column) -> Column:
    """Return whether validators match, or null if none can be compared. ETags use weak comparison, as in If-None-Match."""
    etags = [
        regexp_replace(get_header_value(record.headers, "etag"), "^W/", "")
        for record in (revisit, response)
    ]
    last_modified = [
        get_header_value(record.headers, "last-modified")
        for record in (revisit, response)
    ]
    digests = [lower(record.payload_digest) for record in (revisit, response)]
    return least(
        coalesce(etags[0] == etags[1], last_modified[0] == last_modified[1]),
        digests[0] == digests[1],
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert new headers into the stored ones by name, skipping protected and hop-by-hop headers. Updates go last."""
    stored_headers, new_headers = (
        coalesce(headers, array()) for headers in (stored_headers, new_headers)
    )
    hop_by_hop_names = split(
        lower(coalesce(get_header_value(new_headers, "connection"), lit(""))),
        r"\s*,\s*",
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return bind_once(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~array_contains(excluded, lower(h["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return concat(
            drop_headers(
                stored_headers, transform(updates, lambda h: lower(h["name"]))
            ),
            updates,
        )

    return bind_once(
        drop_headers(new_headers, concat(lit(PROTECTED_HEADERS), hop_by_hop_names)),
        apply_updates,
    )
