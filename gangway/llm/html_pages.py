"""Extract the visible text and metadata of an HTML page in linear time."""

import codecs
import html
import re
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)

# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
    "source": "src",
}

# Unclosed markup matches to the end of the page, which avoids expensive backtracking.
_REST_OF_TAG = r"""([^>=]*(?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*)*)>?"""
_MARKUP = re.compile(
    rf"<(?:((?ai:script|style|template|title))(?=[\s/>]){_REST_OF_TAG}(.*?)(?:</(?ai:\1)[^>]*>?|\Z)"
    rf"|(/?[A-Za-z][^\s/>]*){_REST_OF_TAG}"
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]{1,40})""", re.IGNORECASE | re.ASCII)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, the Content-Type charset, the in-page charset or UTF-8, in order."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset = _CHARSET.search(content_type) or _CHARSET.search(
        content[:1024].decode("latin-1")
    )
    if charset and not content.startswith(codecs.BOM_UTF8):
        try:
            return content.decode(charset[1], "replace")
        except (LookupError, ValueError):
            pass
    return content.decode("utf-8-sig", "replace")


def parse_page(source: str) -> Page:
    """Parse HTML into its text, title, meta tags and links.

    The text is the title followed by one line per block, excluding scripts, styles and comments.
    """
    parts = _MARKUP.split(source.replace("\0", ""))
    visible = [_safe_unescape(parts[0])]
    title = None
    metas = []
    links = []
    for hidden_tag, hidden_attrs, content, tag, attrs, tail in zip(
        *(parts[n::6] for n in range(1, 7))
    ):
        tag = (tag or hidden_tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            visible.append("\0")
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attrs or hidden_attrs or "").get(
                _LINK_ATTRIBUTES[tag]
            )
        ):
            anchor = (
                {"text": _collapse_whitespace(_safe_unescape(tail))}
                if tag == "a"
                else {}
            )
            links.append(
                {
                    "path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}",
                    "url": url,
                    **anchor,
                }
            )
        elif tag == "meta":
            metas.append(_parse_attributes(attrs))
        elif tag == "title" and title is None:
            title = _collapse_whitespace(_safe_unescape(content or ""))
        visible.append(_safe_unescape(tail))
    lines = [
        title,
        *map(_collapse_whitespace, filter(None, "".join(visible).split("\0"))),
    ]
    return Page("\n".join(filter(None, lines)), title, metas, links)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(raw_attrs)
    attrs = (
        (name.strip("\"'").lower(), "".join(values))
        for name, *values in reversed(matches)
    )
    return {name: _safe_unescape(value) for name, value in attrs if name}


def _safe_unescape(text: str) -> str:
    """Unescape HTML entities, replacing oversized numeric references with U+FFFD.

    Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
    """
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


def _collapse_whitespace(text: str) -> str:
    # Fast path: most lines have only single spaces, and checking is much cheaper than rejoining.
    return (
        " ".join(text.split())
        if "  " in text or not text.isprintable()
        else text.strip()
    )
