"""Extract visible text, title, meta tags and links from HTML in one linear-time pass, even on malformed markup."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Block-level elements, whose opening and closing tags produce a line break.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

_ATTRIBUTES_PATTERN = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
# Every alternative also matches at the end of the input, so unterminated markup does not cause backtracking.
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|textarea|title)(?=[\s/>])({_ATTRIBUTES_PATTERN})>?(.*?)(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class ParsedPage(NamedTuple):
    """Content extracted from an HTML page. ``text`` has one line for the title and one per non-blank block."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> ParsedPage:
    """Parse an HTML page, dropping comments, scripts and styles and decoding entities. URLs are not resolved."""
    parts = iter(_MARKUP_RE.split(html))
    title = None
    metas = []
    links = []
    open_anchor = None
    fragments, line_starts = [next(parts)], [0]
    for (
        raw_tag,
        raw_attributes,
        raw_text,
        closing_slash,
        tag,
        attributes,
        tail_text,
    ) in zip(*[parts] * 7):
        tag = (tag or raw_tag or "").lower()
        if tag in BLOCK_TAGS:
            line_starts.append(len(fragments))
        elif closing_slash:
            if tag == "a" and open_anchor:
                link, anchor_start = open_anchor
                link["text"], open_anchor = (
                    _normalize_text(fragments[anchor_start:]),
                    None,
                )
        elif tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes or raw_attributes).get(
                LINK_ATTRIBUTES[tag]
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
                open_anchor = (links[-1], len(fragments)) if tag == "a" else open_anchor
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalize_text([raw_text or ""])
        if tail_text:
            fragments.append(tail_text)
    lines = (
        _normalize_text(fragments[start:stop])
        for start, stop in zip(line_starts, [*line_starts[1:], len(fragments)])
        if start < stop
    )
    return ParsedPage("\n".join(filter(None, [title, *lines])), title, metas, links)


def _parse_attributes(source: str | None) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first value of any duplicate."""
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(
        source or ""
    ):
        attributes.setdefault(
            name.lower(), _unescape_entities(double_quoted or single_quoted or unquoted)
        )
    return attributes


def _normalize_text(fragments: list[str]) -> str:
    return " ".join(_unescape_entities("".join(fragments)).split())


def _unescape_entities(text: str) -> str:
    """Decode HTML entities. Return the text unchanged if a numeric entity exceeds Python's integer digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text
