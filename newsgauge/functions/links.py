"""Expressions that extract links and their checksums from HTML listing pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

# A tag's attributes. A quote only opens a value after '=', and a quoted value may contain '>'.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_COMMENT = r"<!--.*?(?:-->|\z)"
_RAW_TEXT = r"<script\b.*?(?:</script|\z)|<style\b.*?(?:</style|\z)"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_OTHER_ATTRIBUTE = rf"(?!href\s*+=)[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+"
_HREF_PREFIX = rf"<a(?=[\s/])(?:[\s/]++|{_OTHER_ATTRIBUTE})*+href\s*+=\s*+"
# Consume comments, scripts and tags as single tokens so that nothing inside them matches as a link.
_MARKUP = rf"(?:[^<]++|{_COMMENT}|{_RAW_TEXT}|<[a-z]{_ATTRIBUTES}>|<)"

_SECTION = rf"(?is){_MARKUP}(?:(?!{_HREF_PREFIX}){_MARKUP})*+"
_HREF = rf"""(?is)\A{_HREF_PREFIX}({_VALUE}){_ATTRIBUTES}>"""
_CHECKSUM = rf"\A<{_ATTRIBUTES}>[^\r\n]*?MD5: ([0-9a-fA-F]{{32}})"


def split_link_sections(html: Column | str) -> Column:
    """Split the HTML before each link. Every section except any preamble starts with its ``a`` tag."""
    return regexp_extract_all(html, lit(_SECTION), 0)


def extract_href(section: Column | str) -> Column:
    """Extract the raw, unquoted href of a section's leading link, or an empty string if there is none."""
    return regexp_replace(
        regexp_extract(section, _HREF, 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )


def extract_checksum(section: Column | str) -> Column:
    """Extract the first MD5 after a section's link on the same line, lowercased, or null if there is none."""
    return nullif(lower(regexp_extract(section, _CHECKSUM, 1)), lit(""))


def resolve_url(href: Column, page_url: Column) -> Column:
    """Prefix a relative href with its page's directory, leaving absolute URLs unchanged."""
    base_url = regexp_extract(page_url, r"(?s)\A.*/", 0)
    return when(href.rlike(r"\Ahttps?://"), href).otherwise(concat(base_url, href))


def base_name(url: Column | str) -> Column:
    """Return the part of a URL or path after the last slash."""
    return substring_index(url, "/", -1)
