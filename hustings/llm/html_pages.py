"""Extract the visible text, title, meta tags and links from HTML, tolerating malformed markup."""

from __future__ import annotations

import codecs
import re
from html import unescape
from typing import NamedTuple

# Matches the rest of a tag, allowing a closing bracket inside a quoted value.
_TAG_BODY_PATTERN = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_BLOCK_TAG_NAMES = (
    "p|li|br|div|h[1-6]|address|article|aside|blockquote|body|caption|d[dlt]|fieldset|figcaption"
    "|figure|footer|form|header|hr|main|nav|[ou]l|option|pre|section|table|t[dhr]|title"
)
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?![\w-]).*?(?:</\1\s*+>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{_BLOCK_TAG_NAMES})(?![\w-]){_TAG_BODY_PATTERN}>", re.I
)
_ANY_TAG = re.compile(rf"<[A-Za-z/!?]{_TAG_BODY_PATTERN}(?:>|\Z)")
_TITLE = re.compile(rf"<title(?![\w-]){_TAG_BODY_PATTERN}>([^<]*+)", re.I)
_METADATA_TAG = re.compile(
    rf"<(a|area|link|img|iframe|meta)\s({_TAG_BODY_PATTERN})>([^<]*+)", re.I
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_META_TAG = re.compile(rf"<meta[\s/]{_TAG_BODY_PATTERN}", re.I)
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w-]+)""", re.I | re.A)
_BLOCK_SEPARATOR = "\x00"

# Numbers this large are not valid code points, and Python refuses to parse thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A parsed page: its text, with one line per block element, and its metadata."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _find_meta_charset(content: bytes) -> re.Match | None:
    """Find the first charset declared in a meta tag, anywhere in the page."""
    tags = _META_TAG.finditer(_HIDDEN_CONTENT.sub("", content.decode("latin-1")))
    return next(filter(None, (_CHARSET.search(tag[0]) for tag in tags)), None)


def decode(content: bytes, content_type: str) -> str:
    """Decode using the byte-order mark, HTTP charset, meta charset or UTF-8, in that order."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type) or _find_meta_charset(content)
    if charset_match and not content.startswith(codecs.BOM_UTF8):
        try:
            return content.decode(charset_match[1], "replace")
        except (LookupError, ValueError):
            return content.decode("utf-8", "replace")
    return content.decode("utf-8-sig", "replace")


def _unescape(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _normalize_whitespace(text: str) -> str:
    text = _unescape(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def parse_page(html: str) -> Page:
    """Parse a whole page in linear time, skipping scripts, styles and comments."""
    html = _HIDDEN_CONTENT.sub("", html.replace(_BLOCK_SEPARATOR, ""))
    metas, links = [], []
    for tag, tag_body, text in _METADATA_TAG.findall(html):
        tag = tag.upper()
        attrs = {
            key.lower(): _unescape(a or b or c)
            for key, a, b, c in _ATTRIBUTE.findall(tag_body)
        }
        url_attr = "href" if "href" in attrs else "src"
        if tag == "META":
            metas.append(attrs)
        elif url_attr in attrs:
            links.append({"path": f"{tag}@/{url_attr}", "url": attrs[url_attr]})
            if tag == "A":
                links[-1]["text"] = _normalize_whitespace(text)
    blocks = _ANY_TAG.sub("", _BLOCK_TAG.sub(_BLOCK_SEPARATOR, html)).split(
        _BLOCK_SEPARATOR
    )
    lines = map(_normalize_whitespace, filter(None, blocks))
    title = _TITLE.search(html)
    return Page(
        "\n".join(filter(None, lines)),
        title and _normalize_whitespace(title[1]),
        metas,
        links,
    )
