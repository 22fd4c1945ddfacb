"""Spark SQL expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from feedforge.functions.sql import let
from feedforge.llm.frames import lower_ascii

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_QUERY_PATTERN = "'^[^?#]*[?]([^#]*)'"
# Trailing dots in a hostname, and the default HTTP and HTTPS ports.
_REDUNDANT_HOST_SUFFIX_PATTERN = r"r'\.++(?=:|\z)|:0*+(?:80|443)?\z'"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = "'^(?i:utm_[a-z]+|fbclid|gclid|msclkid)(=|$)'"


def extract_host(url: str) -> str:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if missing."""
    return lower_ascii(
        f"coalesce(regexp_extract({url}, {_HOST_AND_PATH_PATTERN}, 1), '')"
    )


def extract_path(url: str) -> str:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return f"coalesce(regexp_extract({url}, {_HOST_AND_PATH_PATTERN}, 2), '')"


def _normalize_percent_encoding(component: str) -> str:
    """Normalize the percent-encoding of ``component``, leaving it unchanged if it is malformed or not valid UTF-8."""
    decoded = f"try_url_decode(replace({component}, '+', '%2B'))"
    encoded = "replace(url_encode(_plain), '+', '%20')"
    return let(
        "_plain",
        decoded,
        rf"IF(NOT contains(_plain, '\uFFFD'), {encoded}, {component})",
    )


def _normalize_path(path: str) -> str:
    """Normalize the percent-encoding of ``path`` and resolve empty, ``.`` and ``..`` segments."""
    merge_expr = (
        r"CASE WHEN _name = '..' THEN regexp_replace(_above, r'(?<=/)[^/]++/\z', '') "
        "WHEN _name IN ('', '.') THEN _above ELSE concat(_above, _name, '/') END"
    )
    finish_expr = (
        "IF(element_at(_names, -1) IN ('', '.', '..'), _folder, rtrim('/', _folder))"
    )
    segments = f"transform(split({path}, '/'), _name -> {_normalize_percent_encoding('_name')})"
    return let(
        "_names",
        segments,
        f"aggregate(_names, '/', (_above, _name) -> {merge_expr}, _folder -> {finish_expr})",
    )


def canonical_url(url: str) -> str:
    """Canonicalize ``url`` so equivalent URLs compare equal (based on RFC 3986, section 6); null if it has no host.

    The scheme is always ``http``. User info, default ports, trailing dots in the host, the fragment and
    tracking parameters are dropped, dot segments are resolved, percent-encoding is normalized and the
    remaining parameters are sorted. Path case and a trailing slash are preserved.
    """
    host = f"nullif(regexp_replace(substring_index({extract_host('_url')}, '@', -1), {_REDUNDANT_HOST_SUFFIX_PATTERN}, ''), '')"
    normalized_param = f"array_join(transform(split(_parameter, '=', 2), _half -> {_normalize_percent_encoding('_half')}), '=')"
    params = f"transform(split(regexp_extract(_url, {_QUERY_PATTERN}), '&'), _parameter -> {normalized_param})"
    filtered_params = f"filter({params}, _parameter -> _parameter <> '' AND _parameter NOT RLIKE {_TRACKING_PARAM_PATTERN})"
    query = f"nullif(array_join(sort_array({filtered_params}), '&'), '')"
    stripped = rf"trim(translate({url}, '\t\r\n', ''))"
    return let(
        "_url",
        stripped,
        f"concat('http://', {host}, concat_ws('?', {_normalize_path(extract_path('_url'))}, {query}))",
    )
