"""Column expressions for parsing and normalising URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"(?s)^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://([^/?#@]*@)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"
# Tracking parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w*|gclid|fbclid)(?:=|$)"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    The scheme and host are lowercased and percent escapes are uppercased. Default ports, fragments and tracking
    parameters are removed, the remaining parameters are sorted, and an empty path becomes ``/``.
    """
    scheme, userinfo, host, path, query = (
        F.regexp_extract(F.rtrim(url), _URL_PARTS_PATTERN, group)
        for group in range(1, 6)
    )
    origin = F.regexp_replace(
        F.concat(F.lower(scheme), F.lit("://"), userinfo, F.lower(host)),
        _DEFAULT_PORT_PATTERN,
        "$1$2",
    )
    parameters = F.filter(
        F.split(_uppercase_percent_escapes(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = F.concat(
        origin, F.when(path == "", "/").otherwise(_uppercase_percent_escapes(path))
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, sorted_query))


def _uppercase_percent_escapes(text: Column) -> Column:
    parts = F.split(text, r"(?=%\p{XDigit}{2})|(?<=%\p{XDigit}{2})")
    normalised = F.transform(
        parts,
        lambda part: F.when(part.rlike(r"^%\p{XDigit}{2}"), F.upper(part)).otherwise(
            part
        ),
    )
    return F.when(text.contains("%"), F.array_join(normalised, "")).otherwise(text)
