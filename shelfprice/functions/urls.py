"""Column expressions over image links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of a URL: after the optional scheme and '//host', before '?' or '#'.
URL_PATH = r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)"
DEFAULT_EXT = ".jpg"


def url_basename(c: Column | str) -> Column:
    """File name a link gives: trailing '/' removed, then the text after the last '/'.

    Query strings, fragments, ';' parameters, blanks and case stay attached.
    NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(F.regexp_replace(c, "/+$", ""), "/", -1)


def link_extension(c: Column | str) -> Column:
    """Extension of the link's last path segment (';' parameters dropped), else '.jpg'.

    Leading blanks and control characters are ignored, trailing ones stay; the dot
    must not be the segment's first character and the extension has at most five
    characters with the dot.  Case is kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    link = F.regexp_replace(c, r"^[\x00-\x20]+", "")
    path = F.regexp_extract(link, URL_PATH, 1)
    segment = F.substring_index(F.substring_index(path, "/", -1), ";", 1)
    dot = F.length(segment) - F.locate(".", F.reverse(segment)) + 1  # 1-based last '.'
    has_dot = F.locate(".", segment) > 0
    ext = F.substring(segment, dot, 1 << 30)
    ok = has_dot & (dot > 1) & (F.length(ext) <= 5)
    return F.when(ok, ext).otherwise(F.lit(DEFAULT_EXT))


def target_name(sample_id: Column | str, link: Column | str) -> Column:
    """Stored file name of a listing's image: decimal id followed by the link's extension."""
    sid = F.col(sample_id) if isinstance(sample_id, str) else sample_id
    return F.concat(sid.cast("string"), link_extension(link))
