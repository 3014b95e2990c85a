"""Column expressions for extracting links from HTML pages.

Each page is scanned once, left to right. Comments, scripts, styles and other tags are consumed whole, so
nothing inside them is mistaken for a link. Possessive quantifiers prevent malformed markup from causing
backtracking or a stack overflow.
"""

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    length,
    lit,
    lpad,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    try_variant_get,
    unhex,
    when,
)

# Match one markup token. Quoted attribute values may contain '>', and unclosed markup extends to the end of the page.
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE})*+(?:>|\z)"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT, _STYLE = (
    rf"{tag}(?=[\s/>]).*?(?:</{tag}(?=[\s/>])[^>]*+>|\z)" for tag in ("script", "style")
)
_MARKUP = rf"<(?>{_COMMENT}|{_SCRIPT}|{_STYLE}|/?[a-z]{_REST_OF_TAG})"

# Skip to the next anchor and capture it, including its content, in group 1.
_BEFORE_ANCHOR = rf"(?:[^<]++|(?!<a[\s/>])(?:{_MARKUP}|<))*+"
_ANCHOR_CONTENT = rf"(?:[^<]++|(?!</?a[\s/>])(?:{_MARKUP}|<))*+"
_NEXT_ANCHOR = rf"(?is){_BEFORE_ANCHOR}(<a{_REST_OF_TAG}{_ANCHOR_CONTENT})?"

# Capture the value of an anchor's first href, without its quotes, in group 1.
_OTHER_ATTRIBUTE = rf"(?!href[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_ATTRIBUTE_VALUE_CAPTURE = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
_HREF = (
    rf"(?is)\A<a(?:[\s/]++|{_OTHER_ATTRIBUTE})*+href\s*+=\s*+{_ATTRIBUTE_VALUE_CAPTURE}"
)

# Match an HTML entity at the start of a string. A name followed by '=' is a query parameter, not an entity.
_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?!=)))"
_NAMED_ENTITIES = json.dumps(html.entities.html5)
# HTML interprets numeric entities in the C1 control range as Windows-1252.
_C1_REPLACEMENTS = {
    code_point: html.unescape(f"&#{code_point};") for code_point in range(0x80, 0xA0)
}


def links(page: Column | str) -> Column:
    """Extract a page's anchors in document order, as structs of ``href`` (empty if missing) and ``text``.

    ``text`` is the anchor's visible text, including nested elements. Use :func:`decoded` to decode HTML entities.
    """

    def parse_anchor(anchor: Column) -> Column:
        href = regexp_extract(anchor, _HREF, 1)
        text = regexp_replace(anchor, f"(?is){_MARKUP}", "")
        return struct(href.alias("href"), text.alias("text"))

    return transform(
        array_remove(regexp_extract_all(page, lit(_NEXT_ANCHOR), 1), ""), parse_anchor
    )


def decoded(link: Column) -> Column:
    """Decode HTML entities in the ``href`` and ``text`` of a struct returned by :func:`links`."""
    return struct(
        decode_entities(link.href).alias("href"),
        decode_entities(link.text).alias("text"),
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities, following the HTML rules for attribute values."""
    decoded_text = array_join(
        transform(split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return when(text.contains("&"), decoded_text).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    entity = regexp_extract(piece, _ENTITY, 1)
    named_char = try_variant_get(
        parse_json(lit(_NAMED_ENTITIES)), format_string("$['%s']", entity), "string"
    )
    decoded_char = when(
        piece.startswith("&#"), _decode_numeric_entity(entity)
    ).otherwise(named_char)
    suffix = piece.substr(length(entity) + 2, length(piece))
    return coalesce(
        when(piece.startswith("&") & (entity != ""), concat(decoded_char, suffix)),
        piece,
    )


def _decode_numeric_entity(entity: Column) -> Column:
    # Eight significant digits already exceed the Unicode range in decimal or hex, so further digits can be ignored.
    digits = regexp_extract(entity, "#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    code_point = (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("bigint")
    )
    decoded_char = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    remapped_char = translate(
        decoded_char,
        "".join(map(chr, _C1_REPLACEMENTS)),
        "".join(_C1_REPLACEMENTS.values()),
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return when(is_valid, remapped_char).otherwise("\N{REPLACEMENT CHARACTER}")
