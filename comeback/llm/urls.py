"""Column expressions for parsing and resolving URLs and extracting a page's alias links."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Link and meta tags. Comments and scripts are matched too, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b)"""
_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?\s*refresh\b)"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']*)"""
_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"']*)"""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """Return the URL path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Return the URL from ``://`` onward, without its fragment; null if it has no host."""
    return F.when(
        extract_host(url) != "",
        F.concat(F.lit("://"), extract_host(url), path(url), _extract_url_part(url, 3)),
    )


def extract_alias_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        )
        raw_target = canonical.when(
            tag.rlike(_REFRESH_PATTERN), F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_compact(
        F.transform(F.regexp_extract_all(html, F.lit(_TAG_PATTERN), 1), extract_target)
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL; null if it has a scheme but no host."""
    origin = F.concat(F.lit("://"), extract_host(base))
    ref_path = F.regexp_extract(reference, "^[^?#]*", 0)
    suffix = F.substr(reference, F.length(ref_path) + 1)
    base_dir = F.when(ref_path.startswith("/"), "").otherwise(
        F.concat(path(base), F.lit("/../"))
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(
            ref_path != "",
            F.concat(
                origin, _remove_dot_segments(F.concat(base_dir, ref_path)), suffix
            ),
        )
        .when(suffix.startswith("?"), F.concat(origin, path(base), suffix))
        .otherwise(base)
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
        return parent.when(segment == ".", acc).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    terminated_path = F.regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
