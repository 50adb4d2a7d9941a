"""Extract anchor elements from stored HTML pages."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Sequence
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    when,
)

from indexmill.functions.arrow import map_values
from indexmill.functions.values import any_of

# Possessive quantifiers prevent stack overflows in Java's regex engine on long pages.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_TAIL_PATTERN = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+(?:>|\z)"
_ANCHOR_OPEN_PATTERN = rf"<a(?=[\s/>]){_TAG_TAIL_PATTERN}"
_MARKUP_PATTERN = (
    rf"(?is)(</?a(?=[\s/>]){_TAG_TAIL_PATTERN})"
    r"|<!--.*?(?:-->|\z)"
    rf"|<(script|style)(?=[\s/>]){_TAG_TAIL_PATTERN}.*?(?:</\2(?=[\s/>]){_TAG_TAIL_PATTERN}|\z)"
    rf"|</?[a-z]{_TAG_TAIL_PATTERN}"
    r"|<[!?][^>]*+>?"
)
# Replaces stripped markup to keep adjacent text nodes separate. It is itself markup, so it can't collide with text.
_MARKUP_PLACEHOLDER = "<!>"
_ANCHOR_PATTERN = rf"(?i){_ANCHOR_OPEN_PATTERN}(?:[^<]++|<(?!/?a[\s/>]))*+"
_HREF_PATTERN = (
    rf"(?i)^<a(?:[\s/]++|(?!href[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+)*+"
    r"""href(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
)
_CHARACTER_REFERENCE_PATTERN = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))"
)


def extract_anchors(
    pages: DataFrame, search_terms: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per ``<a>`` element in ``pages(url, html)``.

    The output columns are ``page_url``, ``anchor_no`` (1-based per page), ``href`` (null if absent)
    and ``anchor_text``. Comments, scripts and styles are ignored. An unclosed anchor ends where
    the next one starts. If ``search_terms`` is given, anchors that can't contain any of the terms
    are filtered out before parsing.
    """
    anchor_tags_and_text = regexp_replace(
        "html", _MARKUP_PATTERN, f"$1{_MARKUP_PLACEHOLDER}"
    )
    anchors = pages.select(
        col("url").alias("page_url"),
        posexplode(regexp_extract_all(anchor_tags_and_text, lit(_ANCHOR_PATTERN), 0)),
    )
    if search_terms is not None:
        anchors = anchors.filter(any_of(map(col("col").contains, ["&", *search_terms])))
    anchors = anchors.select(
        "page_url",
        expr("pos + 1 AS anchor_no"),
        get(regexp_extract_all("col", lit(_HREF_PATTERN), 1), 0).alias("href"),
        regexp_replace("col", f"(?i)^{_ANCHOR_OPEN_PATTERN}", "").alias("anchor_text"),
    )
    href = _decode_html_entities(
        "href", _unescape_attribute, "replace(href, '&amp;', '&')"
    )
    text = _decode_html_entities(
        "anchor_text",
        _unescape_text,
        f"replace(replace(anchor_text, '&amp;', '&'), '{_MARKUP_PLACEHOLDER}')",
    )
    return anchors.withColumns({"href": href, "anchor_text": text})


def _decode_html_entities(
    column: str, decode_fn: Callable[[str], str], fast_path_sql: str
) -> Column:
    """Decode HTML entities, using Python only for values with a character reference other than ``&amp;``."""
    has_references = expr(f"contains(replace({column}, '&amp;'), '&')")
    return coalesce(
        map_values(when(has_references, col(column)), decode_fn, "string"),
        expr(fast_path_sql),
    )


def _unescape_text(text: str) -> str:
    return "".join(map(html.unescape, text.split(_MARKUP_PLACEHOLDER)))


def _unescape_attribute(value: str) -> str:
    """Decode character references such as ``&amp;``, preserving query parameters such as ``&copy=1``."""

    def decode_reference(match: re.Match) -> str:
        name = match.group(1)
        return (
            html.unescape(match.group())
            if name is None
            else html5.get(name, match.group())
        )

    return _CHARACTER_REFERENCE_PATTERN.sub(decode_reference, value)
