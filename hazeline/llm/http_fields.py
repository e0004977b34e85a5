"""Column expressions for URLs and HTTP response heads (status line and headers)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import let

# Query parameters used only for visitor tracking.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"

# Headers that a 304 never updates (RFC 9111, 3.1 and 3.2): connection-specific headers and
# those that describe the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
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
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    The scheme and host are lowercased, an empty path becomes ``/`` and query parameters are sorted.
    WARC 1.0 angle brackets, default ports, the fragment and tracking parameters are removed.
    """
    stripped_url = F.regexp_replace(url, r"(?s)^\s*<?|(#.*|>?\s*)$", "")
    origin = F.lower(F.regexp_extract(stripped_url, ORIGIN_PATTERN, 0))
    path = F.regexp_extract(stripped_url, f"(?:{ORIGIN_PATTERN})?([^?]*)", 1)
    parameters = F.filter(
        F.split(F.regexp_extract(stripped_url, r"(?s)\?(.*)", 1), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    return F.concat(
        F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2"),
        F.regexp_replace(path, r"\A\z", "/"),
        F.regexp_replace(query, r"(?s)\A(?=.)", "?"),
    )


def parse_status_code(head: Column) -> Column:
    """Extract the status code from a response's status line, or null if it is missing."""
    return F.regexp_extract(head, r"^HTTP/[0-9.]+ +([0-9]{3})\b", 1).try_cast("int")


def parse_headers(head: Column) -> Column:
    """Parse headers into an ordered array of (lowercase ``name``, ``value``); empty for null."""
    unfolded = F.regexp_replace(F.coalesce(head, F.lit("")), r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"(?dm)^[^\s:]+:[^\r\n]*"), 0)
    return F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )


def validators_match(stored: Column, update: Column) -> Column:
    """Check whether a 304's validators match the stored response; null if none are comparable.

    ETags take precedence if both have one: a strong ETag requires an identical strong ETag, and a
    weak one the same opaque tag. Otherwise the two ``Last-Modified`` values must be equal.
    """
    old_etag, new_etag = (
        F.get(_get_header_values(headers, "etag"), 0) for headers in (stored, update)
    )
    old_modified, new_modified = (
        F.get(_get_header_values(headers, "last-modified"), 0)
        for headers in (stored, update)
    )
    return F.coalesce(
        (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag)),
        new_modified == old_modified,
    )


def merge_headers(stored: Column, update: Column) -> Column:
    """Upsert a 304's updatable headers into the stored ones, listing unchanged headers first."""
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values(update, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )

    def upsert_headers(updatable_names: Column) -> Column:
        return F.concat(
            F.filter(
                stored,
                lambda header: ~F.array_contains(updatable_names, header["name"]),
            ),
            F.filter(
                update, lambda header: F.array_contains(updatable_names, header["name"])
            ),
        )

    return let(F.array_except(update["name"], excluded_names), upsert_headers)


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]
