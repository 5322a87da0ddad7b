"""Feed documents of every dialect, read from the bytes that a publisher sends.

A document counts only if it is complete, well-formed XML. Names are resolved
by namespace, so prefixes don't matter; neither do document type declarations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.entities import name2codepoint
from xml.etree import ElementTree

ATOM = "{http://www.w3.org/2005/Atom}"
ATOM_03 = "{http://purl.org/atom/ns#}"
RDF = "{http://www.w3.org/1999/02/22-rdf-syntax-ns#}"
DUBLIN_CORE = "{http://purl.org/dc/elements/1.1/}"

_DECLARED_ENCODING = re.compile(rb"^\s*<\?xml[^>]*encoding\s*=\s*[\"']([A-Za-z0-9._-]+)[\"']")
_MARKS = [(b"\xef\xbb\xbf", "utf-8"), (b"\xff\xfe", "utf-16-le"), (b"\xfe\xff", "utf-16-be")]
# A declaration in two-byte characters shows their order without a mark.
_WIDE = [(b"<\0?\0", "utf-16-le"), (b"\0<\0?", "utf-16-be")]


def decode(raw: bytes, charset: str | None = None, errors: str = "strict") -> str:
    """Text of a document by its byte-order mark, else ``charset``, else its XML declaration, else UTF-8.

    Unknown encodings are passed over; with strict ``errors`` bytes that don't
    fit the encoding raise a ``UnicodeDecodeError``.
    """
    for mark, encoding in _MARKS:
        if raw.startswith(mark):
            return raw[len(mark) :].decode(encoding, errors)
    declared = _DECLARED_ENCODING.match(raw)
    wide = next((encoding for start, encoding in _WIDE if raw.startswith(start)), None)
    for encoding in (charset, wide, declared and declared[1].decode("ascii"), "utf-8"):
        try:
            if encoding:
                return raw.decode(encoding, errors)
        except LookupError:
            continue


@dataclass
class Document:
    """A feed's dialect and its entries: (tags, title, address, publication time as written)."""

    dialect: str
    entries: list[tuple[list[str], str | None, str | None, str | None]]


def _text(entry: ElementTree.Element, *names: str) -> str | None:
    """Whole text of the first child with the first of these names that there is."""
    for name in names:
        if (child := entry.find(name)) is not None:
            return "".join(child.itertext())
    return None


def _texts(entry: ElementTree.Element, name: str) -> list[str]:
    return ["".join(child.itertext()) for child in entry.findall(name)]


def read(text: str) -> Document | None:
    """The feed that ``text`` holds, or None if it is not one complete, well-formed feed document.

    Dialects are ``rss2`` (RSS 2.0), ``rss`` (0.9x), ``rdf`` (RSS 0.90 and 1.0),
    ``atom`` (Atom 1.0) and ``atom03``. An empty element gives an empty text, a
    missing one None.
    """
    parser = ElementTree.XMLParser()
    # Named characters that older document types declare elsewhere; undeclared ones are still errors.
    parser.entity.update((name, chr(code)) for name, code in name2codepoint.items())
    try:
        parser.feed(text.removeprefix("﻿"))
        root = parser.close()
    except (ElementTree.ParseError, UnicodeEncodeError):
        return None
    space, _, name = root.tag.rpartition("}")
    own = space + "}" if space else ""
    version = (root.get("version") or "").strip()
    if name == "rss" and (version == "2.0" or version.startswith("0.9")):
        found = [
            (_texts(e, own + "category"), _text(e, own + "title"), _text(e, own + "guid", own + "link"), _text(e, own + "pubDate"))
            for e in root.findall(f"{own}channel/{own}item")
        ]
        return Document("rss2" if version == "2.0" else "rss", found)
    if root.tag == RDF + "RDF":
        items = [e for e in root if isinstance(e.tag, str) and e.tag.rpartition("}")[2] == "item"]
        of = lambda e, child: _text(e, e.tag[:-4] + child)
        about = lambda e: e.get(RDF + "about", of(e, "link"))
        return Document("rdf", [(_texts(e, DUBLIN_CORE + "subject"), of(e, "title"), about(e), _text(e, DUBLIN_CORE + "date")) for e in items])
    if root.tag == ATOM + "feed":
        tags = lambda e: [c.get("term") for c in e.findall(ATOM + "category")]
        return Document("atom", [(tags(e), _text(e, ATOM + "title"), _text(e, ATOM + "id"), _text(e, ATOM + "published")) for e in root.findall(ATOM + "entry")])
    if root.tag == ATOM_03 + "feed":
        entries = root.findall(ATOM_03 + "entry")
        return Document("atom03", [(_texts(e, DUBLIN_CORE + "subject"), *(_text(e, ATOM_03 + n) for n in ("title", "id", "issued"))) for e in entries])
    return None
