"""Host and domain extraction from URLs.

Two rules exist, because two jobs need different things:

* the *decoded* rule (relevance ranking, client mart): percent-decode the URL
  as UTF-8, take the host with its case kept, drop one leading ``www.``; any
  failure gives the empty string, which is then counted like a domain;
* the *parsed* rule (feature vectors): parse the raw URL as a URI, lower-case
  its host, and remove every ``www`` plus the character after it; a URL that
  does not parse gives NULL and the visit is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' not followed by two hex digits is an invalid escape.
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"

# On decoded text: optional leading white space, scheme (http, https, ftp or
# file, any case), '://', optional user info ending in '@', then the host: a
# bracketed IPv6 literal or the text up to ':', '/', '?', '#' or the end.
_DECODED_HOST = r"(?i)^\s*(?:https?|ftp|file)://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)"

# A host the parsed rule accepts: ASCII letters, digits, '-' and '.'.
_PLAIN_HOST = r"^[A-Za-z0-9.-]+$"

_REPLACEMENT = "�"


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def decode_url(url: Column) -> Column:
    """Percent-decode as UTF-8 ('+' becomes a space).

    NULL when an escape is invalid or the escaped bytes are not valid UTF-8.
    The decoder replaces bad byte sequences with U+FFFD, so a decoded text
    holding more U+FFFD than the URL spelled out (literally or as
    ``%EF%BF%BD``) came from invalid UTF-8.  Both checks start with a cheap
    ``instr`` test, so the common URL (no bad escape, no U+FFFD) pays for no
    regular expression or counting.
    """
    decoded = F.try_url_decode(url)
    bad_escape = (F.instr(url, "%") > 0) & url.rlike(_BAD_ESCAPE)
    spelled = _occurrences(url, _REPLACEMENT) + _occurrences(F.upper(url), "%EF%BF%BD")
    bad_utf8 = (F.instr(decoded, _REPLACEMENT) > 0) & (_occurrences(decoded, _REPLACEMENT) > spelled)
    return F.when(~bad_escape & ~bad_utf8, decoded)


def decoded_host(url: Column) -> Column:
    """Host of the decoded URL, case kept; '' when decoding or parsing fails."""
    host = F.regexp_extract(decode_url(url), _DECODED_HOST, 1)
    return F.coalesce(host, F.lit(""))


def strip_www(host: Column) -> Column:
    """Remove one leading lower-case 'www.' ('WWW.' and 'www2.' stay)."""
    return F.regexp_replace(host, r"^www\.", "")


def url_domain(url: Column) -> Column:
    """The decoded rule: host of the decoded URL without a leading 'www.'.
    Never NULL for a non-NULL URL."""
    return strip_www(decoded_host(url))


def parsed_host(url: Column) -> Column:
    """Lower-cased host of the raw URL parsed as a URI, without user info or
    port; NULL when the URL is not a valid URI or its host is not plain
    ASCII letters, digits, '-' and '.'."""
    host = F.try_parse_url(url, F.lit("HOST"))
    return F.when(host.rlike(_PLAIN_HOST), F.lower(host))


def remove_www_pattern(host: Column) -> Column:
    """Remove every 'www' together with the single character after it,
    scanning left to right ('awwwb.test' gives 'a.test')."""
    return F.regexp_replace(host, "www.", "")


def visit_domain(url: Column) -> Column:
    """The parsed rule used by the feature vectors."""
    return remove_www_pattern(parsed_host(url))
