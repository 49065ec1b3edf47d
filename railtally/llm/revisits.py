"""Resolve a crawl's "not modified" revisit records to their original content.

When a server returns 304, the crawler stores a revisit record with no body. Its content comes from
the latest preceding full response for the same URL, provided their cache validators match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.warc import HEADERS_SCHEMA, header
from railtally.scratch import ScratchSpace, materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

VALIDATED = "validated"
ASSUMED = "assumed"
MISMATCH = "mismatch"
NO_RESPONSE = "no_response"

# Headers that a 304 must not update (RFC 9111, 3.1 and 3.2): hop-by-hop headers and those
# that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Capture groups: scheme, host, port, path and query.
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)\.?(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL, dropping the parts that do not affect which resource it identifies.

    Lowercases the scheme and host, removes userinfo, default port, fragment and tracking parameters, sorts
    the remaining parameters, and replaces an empty path with `/`. Values that are not URLs are only trimmed.
    """
    url = F.trim(url)
    scheme, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    is_default_port = (port == "") | F.concat(F.lower(scheme), F.lit(":"), port).isin(
        "http:80", "https:443"
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    base_url = F.concat(
        F.lower(scheme),
        F.lit("://"),
        F.concat_ws(":", F.lower(host), F.when(~is_default_port, port)),
        F.when(path == "", "/").otherwise(path),
    )
    canonical = F.concat_ws(
        "?", base_url, F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    )
    return F.when(scheme != "", canonical).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of `parse_archives`.

    Each row has the revisit's `record_id`, `target_uri`, canonical `url` and `warc_date`, plus the
    `original_id` and `original_date` of the latest strictly earlier, untruncated 200 response. Ties are
    broken by the greatest record id. The `outcome` is one of:

    - `validated`: the ETags match or, if either is missing, the Last-Modified headers match.
    - `assumed`: the two records have no validator type in common.
    - `mismatch`: the validators differ, so the version the server referred to is not in the crawl.
    - `no_response`: there is no earlier response, or the revisit is missing its URL or date.

    The first two outcomes get the original's `payload` and its `headers` updated from the revisit; otherwise
    both are null. Duplicate revisits produce duplicate rows; duplicate responses do not.
    """
    record_type = F.col("record_type")
    is_revisit = (record_type == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    is_full_response = (
        (record_type == "response")
        & (F.col("status") == 200)
        & ~F.col("is_truncated").eqNullSafe(True)
    )
    captures = materialize(
        records.filter(is_revisit | is_full_response).select(
            F.monotonically_increasing_id().alias("key"),
            (record_type == "revisit").alias("is_revisit"),
            "record_id",
            "target_uri",
            canonical_url(F.col("target_uri")).alias("url"),
            "warc_date",
            F.coalesce("headers", F.array().cast(HEADERS_SCHEMA)).alias("headers"),
            "payload",
        )
    )
    with ScratchSpace() as scratch:
        latest_responses = scratch.table(_find_latest_responses(captures, scratch))
        revisits = materialize(
            captures.filter("is_revisit").join(
                latest_responses, ["url", "warc_date"], "left"
            )
        )

    originals = captures.filter(~F.col("is_revisit")).select(
        F.col("key").alias("original_key"),
        F.struct("record_id", "warc_date", "headers", "payload").alias("original"),
    )
    stored = F.col("original.headers")
    incoming = F.col("headers")
    is_resolved = F.col("outcome").isin(VALIDATED, ASSUMED)
    return (
        # Unmatched revisits use their own key as the join key to avoid skew on null.
        revisits.withColumn("original_key", F.coalesce("original_key", "key"))
        .join(originals, "original_key", "left")
        .withColumn(
            "outcome",
            F.when(stored.isNull(), NO_RESPONSE).otherwise(
                _compare_validators(stored, incoming)
            ),
        )
        .select(
            "record_id",
            "target_uri",
            "url",
            "warc_date",
            "outcome",
            F.col("original.record_id").alias("original_id"),
            F.col("original.warc_date").alias("original_date"),
            F.when(is_resolved, _merge_headers(stored, incoming)).alias("headers"),
            F.when(is_resolved, F.col("original.payload")).alias("payload"),
        )
    )


def _find_latest_responses(captures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the `original_key` for each revisit's `url` and `warc_date` with an as-of join.

    Captures are pre-aggregated by timestamp, and each URL is sorted in hourly buckets. Only one row
    per hour is used to look back across buckets, so no single task gets all the captures of a hot URL.
    """
    response = F.when(~F.col("is_revisit"), F.struct("warc_date", "record_id", "key"))
    by_timestamp = scratch.table(
        captures.filter((F.col("url") != "") & F.col("warc_date").isNotNull())
        .groupBy("url", "warc_date")
        .agg(
            F.max(response).alias("response"), F.max("is_revisit").alias("is_revisited")
        )
        .withColumn("hour", F.date_trunc("hour", "warc_date"))
    )

    def get_previous_response_key(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response").over(window)["key"]

    hourly_lookback = scratch.table(
        by_timestamp.groupBy("url", "hour")
        .agg(F.max("response").alias("response"))
        .select(
            "url", "hour", get_previous_response_key("hour", "url").alias("before_hour")
        )
    )
    return (
        by_timestamp.withColumn(
            "within_hour", get_previous_response_key("warc_date", "url", "hour")
        )
        .filter("is_revisited")
        .join(hourly_lookback, ["url", "hour"])
        .select(
            "url",
            "warc_date",
            F.coalesce("within_hour", "before_hour").alias("original_key"),
        )
    )


def _compare_validators(stored: Column, incoming: Column) -> Column:
    """Return the validation outcome. ETags use weak comparison, as the server does for If-None-Match."""
    old_etag, new_etag = (
        F.regexp_replace(header(headers, "etag"), "^W/", "")
        for headers in (stored, incoming)
    )
    is_match = F.coalesce(
        old_etag == new_etag,
        header(stored, "last-modified") == header(incoming, "last-modified"),
    )
    return F.when(is_match, VALIDATED).when(~is_match, MISMATCH).otherwise(ASSUMED)


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Merge the 304's permitted headers into the stored headers, replacing all entries with the same name."""

    def get_name(entry: Column) -> Column:
        return F.lower(entry["name"])

    hop_by_hop = F.split(
        F.lower(F.coalesce(header(incoming, "connection"), F.lit(""))), r"\s*,\s*"
    )
    updates = F.filter(
        incoming,
        lambda h: ~get_name(h).isin(*PROTECTED_HEADERS)
        & ~F.array_contains(hop_by_hop, get_name(h)),
    )
    updated_names = F.transform(updates, get_name)
    return F.concat(
        F.filter(stored, lambda h: ~F.array_contains(updated_names, get_name(h))),
        updates,
    )
