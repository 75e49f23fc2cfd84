"""Column expressions for URL parsing and canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    char,
    coalesce,
    concat,
    conv,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    when,
)

from tagferry.functions.text import ascii_lower

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = (
    r"(?i)^(utm_[^=]*|dclid|fbclid|gclid|igshid|mc_cid|mc_eid|msclkid|yclid)(=|\z)"
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LENIENT_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, after the first `://` up to `/`, `?` or `#`; else ''."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, after the host up to a `?` or `#`; '' if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to `host/path?query` so that equivalent URLs are equal. Null stays null.

    Removes the scheme, user info, `www.`, default ports, dot segments, repeated and trailing
    slashes, a trailing `index.html`, tracking parameters and the fragment. The host is lowercased,
    unnecessary percent escapes are decoded, and the query parameters are sorted.
    """
    host, path, query = (
        regexp_extract(trim(url), _LENIENT_URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = regexp_replace(ascii_lower(host), r"^www\.|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(
        _resolve_dot_segments(_normalise_percent_encoding(path)),
        r"(^|/)index\.html?\z",
        "",
    )
    parameters = F.filter(
        split(_normalise_percent_encoding(query), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = array_join(sort_array(parameters), "&")
    return regexp_replace(concat(host, lit("/"), path, lit("?"), query), r"\?\z", "")


def _resolve_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` in a path and join the remaining segments with slashes."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    def resolve(segments: Column) -> Column:
        resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
        return when(array_contains(segments, ".."), resolved).otherwise(segments)

    path_segments = array_remove(array_remove(split(path, "/"), ""), ".")
    # Wrap the segments in a one-element array to evaluate them once, not on each use in `resolve`.
    return array_join(transform(array(path_segments), resolve)[0], "/")


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded letters, digits and `-._~`, and uppercase all other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_digits = substring(chunk, 2, 2)
        character = char(conv(hex_digits, 16, 10).cast("int"))
        normalized = when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            concat(lit("%"), translate(hex_digits, "abcdef", "ABCDEF"))
        )
        is_escape = chunk.rlike(r"^%\p{XDigit}{2}")
        return when(is_escape, concat(normalized, substr(chunk, lit(4)))).otherwise(
            chunk
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")
