"""Extract the visible text, title and links from an HTML page.

Unclosed constructs extend to the end of the page, so malformed markup is parsed in linear time.
"""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text, and those whose content a browser does not render.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
HIDDEN_TAGS = "script|style|template|title"
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "script": "src",
}

INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<unseen>{HIDDEN_TAGS})(?![\w-])(?P<unseen_attributes>{INSIDE_TAG})>?(?P<content>.*?)(?:</(?P=unseen)\s*>|\Z)"
    rf"|(?P<name>/?[a-z][^\s/>]*+)(?P<attributes>{INSIDE_TAG})>?"
    rf"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def _unescape_html(escaped: str) -> str:
    return (
        unescape(OVERLONG_REFERENCE.sub("\ufffd", escaped))
        if "&" in escaped
        else escaped
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in ATTRIBUTE.findall(raw_attributes)
    }


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`.

    The text is the title followed by one line per block, with whitespace collapsed and empty lines removed.
    """
    lines = [[]]
    title = None
    links = []
    metas = []
    position = 0
    for match in MARKUP.finditer(html):
        lines[-1].append(html[position : match.start()])
        position = match.end()
        tag = (match["name"] or match["unseen"] or "").lower()
        if tag.lstrip("/") in BLOCK_TAGS:
            lines.append([])
        elif tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(
                match["attributes"] or match["unseen_attributes"] or ""
            ).get(LINK_ATTRIBUTES[tag]):
                links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif tag == "meta":
            metas.append(_parse_attributes(match["attributes"]))
        elif tag == "title" and title is None:
            title = " ".join(_unescape_html(match["content"]).split())
    lines[-1].append(html[position:])
    normalized_lines = (
        " ".join(_unescape_html("".join(parts)).split()) for parts in lines
    )
    return Page(
        "\n".join(filter(None, [title, *normalized_lines])), title, links, metas
    )
