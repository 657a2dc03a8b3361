"""Derived records for web archives: metadata and plain text of each response.

For every WARC response record, two records are made. The ``conversion`` record
holds the page's plain text, the ``metadata`` record the source's HTTP headers,
digests and links. Both name the response in WARC-Refers-To and keep its target
and date; the metadata record names the conversion record in WARC-Concurrent-To.
Record ids follow from the response's id, so that a repeated run gives the same
records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "head"}
#: Elements that stand on lines of their own.
_LINES = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure", "footer", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td",
          "th", "title", "tr", "ul"}
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.links: list[str] = []
        self.title: list[str] = []
        self.hidden: str | None = None
        self.in_title = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a" and (link := dict(attrs).get("href")):
            self.links.append(link)
        self.in_title = tag == "title"
        if self.hidden is None and tag in _HIDDEN - {"head"}:
            self.hidden = tag
        if tag in _LINES:
            self.parts.append("\n")

    def handle_endtag(self, tag: str) -> None:
        self.in_title = False
        if tag == self.hidden:
            self.hidden = None
        if tag in _LINES:
            self.parts.append("\n")

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title.append(data)
        elif self.hidden is None:
            self.parts.append(data)


def plain_text(html: str) -> tuple[str, str, list[str]]:
    """Text with one line per block, title, and link targets in order."""
    page = _Page()
    page.feed(html)
    page.close()
    lines = (" ".join(line.split()) for line in "".join(page.parts).split("\n"))
    return "\n".join(filter(None, lines)), " ".join("".join(page.title).split()), page.links


def split_record(record: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Header fields in order and the block, cut to its stated length."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = [tuple(part.strip() for part in line.split(":", 1))
              for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line]
    length = dict((name.lower(), value) for name, value in fields).get("content-length", "")
    return fields, block[:int(length)] if length.isdigit() else block


def join_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A complete record with its length and the two line ends after it."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derive(record: bytes) -> list[tuple[str, str, str, str, bytes]]:
    """(type, record id, refers-to, target, record) of the metadata and the conversion record.

    Records that are no response, or have no id, give none.
    """
    fields, block = split_record(record)
    source = {name.lower(): value for name, value in fields}
    refers = source.get("warc-record-id", "")
    if source.get("warc-type", "").lower() != "response" or not refers:
        return []
    head, _, body = block.partition(b"\r\n\r\n")
    status, *headers = head.decode("latin-1").split("\r\n")
    kind = next((h.split(":", 1)[1] for h in headers if h.lower().startswith("content-type:")), "")
    charset = _CHARSET.search(kind) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        html = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        html = body.decode("utf-8", "replace")
    text, title, links = plain_text(html)
    target = source.get("warc-target-uri", "")
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, refers + kind)}>" for kind in ("metadata", "conversion")}
    kept = [(name, source[name.lower()]) for name in ("WARC-Target-URI", "WARC-Date") if name.lower() in source]

    def made(kind: str, content_type: str, block: bytes, more: list[tuple[str, str]]) -> tuple:
        head = [("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", refers), *kept, *more,
                ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type)]
        return kind, ids[kind], refers, target, join_record(head, block)

    def absolute(link: str) -> str:
        try:
            return urljoin(target, link)
        except ValueError:
            return link

    facts = [("http-status", status), *(("http-header", h) for h in headers if h),
             *((f"source-{name.lower()}", value) for name, value in fields if name.lower().endswith("-digest")),
             ("computed-payload-digest", digest(body)), ("title", title),
             *(("outlink", absolute(link)) for link in links)]
    block = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in facts if value)
    return [made("metadata", "application/warc-fields", block.encode("utf-8", "replace"),
                 [("WARC-Concurrent-To", ids["conversion"])]),
            made("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), [])]


def derivatives(responses: DataFrame, key: str = "page_id", record: str = "record") -> DataFrame:
    """Metadata and conversion records of raw response records, beside the key of their row.

    Null records and those that are no response give no rows; an empty page gives
    an empty text. Repeated rows give repeated records with equal ids.
    """
    schema = f"`{key}` long, type string, record_id string, refers_to string, target_uri string, record binary"

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                own = batch[at:at + 500]
                rows = [(k, *made) for k, raw in zip(own[key], own[record]) if raw is not None for made in derive(bytes(raw))]
                yield pd.DataFrame(rows, columns=[key, "type", "record_id", "refers_to", "target_uri", "record"])

    return responses.select(F.col(key).cast("long"), F.col(record).cast("binary")).mapInPandas(convert, schema)
