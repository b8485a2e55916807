"""Derived WARC records: metadata and plain text of archived web responses.

Each response becomes a ``metadata`` record, with its title, links, HTTP headers and digests, and, if
it holds HTML or plain text, a ``conversion`` record with the readable text. Both name the response
that they refer to, so they can live in files of their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Comments, elements whose content is no text, and tags. A quoted value may hold ``>``. What is never
#: closed runs to the end of the page, so that each part of a page is looked at once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<hidden>script|style|template|noscript)\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<tag>/?[a-z][^\s/>]*)(?P<attributes>(?:=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
BREAKING = set(
    "address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol "
    "option p pre section table td th title tr ul".split()
)
TITLE_END = re.compile("</title", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*+=\s*+(?:\"([^\"]*)\"?|'([^']*)'?|(\S*)))?")
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
NEW_LINE = "\r\n"


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def read_page(page: str) -> tuple[str, list[str], str]:
    """Title, link targets and text of an HTML page, in one pass over its tags.

    The text has a line for each block; scripts, styles and comments are left out.
    """
    parts, links, title, done = [], {}, None, 0
    for found in MARKUP.finditer(page):
        parts.append(page[done : found.start()].replace("\n", " "))
        done, tag = found.end(), (found["tag"] or "").lower()
        if tag.strip("/") in BREAKING:
            parts.append("\n")
        if tag == "a":
            values = (one_line(x[2] or x[3] or x[4] or "") for x in ATTRIBUTE.finditer(found["attributes"]) if x[1].lower() == "href")
            links[next(values, "")] = True
        if tag == "title" and title is None:
            end = TITLE_END.search(page, done)
            title = one_line(page[done : end.start()]) if end else ""
    text = html.unescape("".join([*parts, page[done:].replace("\n", " ")]))
    return title or "", [x for x in links if x], LINES.sub("\n", BLANKS.sub(" ", text)).strip()


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode()).digest()).decode()


def split_message(message: str) -> tuple[list[str], str]:
    """Status line and headers of an HTTP message, and its body."""
    head, _, body = message.partition(NEW_LINE * 2)
    return [line for line in head.split(NEW_LINE) if line], body


def record(kind: str, source: dict, content_type: str, content: str) -> dict:
    """A record of type ``kind`` about ``source``; its id depends on these two alone.

    A source without an id is known by its address, date and content.
    """
    refers_to = source["record_id"] or ""
    about = refers_to or " ".join([source["target_uri"] or "", source["date"] or "", digest(source["message"] or "")])
    made = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {about}')}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": made,
        "WARC-Date": source["date"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": refers_to,
        "WARC-Block-Digest": digest(content),
        "Content-Type": content_type,
        "Content-Length": str(len(content.encode())),
    }
    head = [f"{k}: {one_line(v)}" for k, v in fields.items() if v]
    return {
        "record_type": kind, "record_id": made, "refers_to": source["record_id"], "target_uri": source["target_uri"],
        "block_digest": fields["WARC-Block-Digest"], "content": content,
        "record": NEW_LINE.join(["WARC/1.1", *head, "", content]),
    }


def derive(source: dict) -> list[dict]:
    """The records derived from one response."""
    headers, body = split_message(source["message"] or "")
    kind = next((h.partition(":")[2].strip().lower() for h in headers if h.lower().startswith("content-type:")), "")
    is_html = "html" in kind
    facts = [("source-payload-digest", source["payload_digest"] or digest(body))]
    facts += [("http", h) for h in headers]
    text = body
    if is_html:
        title, links, text = read_page(body)
        facts += [("title", title)] * bool(title) + [("outlink", link) for link in links]
    out = [record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}{NEW_LINE}" for k, v in facts))]
    if is_html or kind.startswith("text/plain"):
        out.append(record("conversion", source, "text/plain; charset=utf-8", text))
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses``.

    ``responses`` has one row per response record: ``record_id``, ``target_uri``, ``date``,
    ``payload_digest`` and ``message`` (the whole HTTP message as text). Other columns are ignored.
    Null fields are left out of the record headers; a null message has no headers and no body, so
    only a metadata record. Repeated rows give repeated records with the same ids; without rows there
    are no records. Pages of any length are read whole, in time that grows with their length.
    ``record`` is the complete record as it stands in a file.
    """
    columns = ["record_id", "target_uri", "date", "payload_digest", "message"]
    fields = ["record_type", "record_id", "refers_to", "target_uri", "block_digest", "content", "record"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500].astype(object)
                rows = rows.where(rows.notna(), None).to_dict("records")
                yield pd.DataFrame([r for source in rows for r in derive(source)], columns=fields)

    rows = responses.selectExpr(*(f"CAST({c} AS STRING) AS {c}" for c in columns))
    return rows.mapInPandas(run, ", ".join(f"{f} string" for f in fields))


def write_records(records: DataFrame, path: str) -> None:
    """Write the records as WARC files, one per task, replacing earlier output at ``path``."""
    records.select("record").write.mode("overwrite").option("lineSep", NEW_LINE * 2).text(path)
