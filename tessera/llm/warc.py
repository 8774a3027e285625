"""Deriving metadata and plain-text records from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.html import text_blocks
from tessera.llm.tables import text_slices

_LINK = re.compile(r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^"'\s>]+))""", re.IGNORECASE)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)
_LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_FIELDS = ("source_id", "record_id", "warc_type", "refers_to", "target_uri", "date", "source_digest", "content_type", "block_digest", "content_length", "record")
_SCHEMA = ", ".join(f"{f} {'long' if f == 'content_length' else 'string'}" for f in _FIELDS)


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: str) -> str:
    return " ".join(value.split())


def _record(response: dict, kind: str, content_type: str, block: str) -> dict:
    """One record with its headers, linked to the response."""
    data = block.encode()
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response['record_id']} {kind}')}>"
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": response["record_id"], "WARC-Target-URI": response["target_uri"],
        "WARC-Date": response["date"], "WARC-Refers-To-Payload-Digest": response["payload_digest"], "WARC-Block-Digest": digest(data),
        "Content-Type": content_type, "Content-Length": str(len(data)),
    }
    head = "".join(f"{k}: {_line(v)}\r\n" for k, v in headers.items() if v is not None)
    values = (response["record_id"], own, kind, response["record_id"], response["target_uri"], response["date"], response["payload_digest"],
              content_type, headers["WARC-Block-Digest"], len(data), f"WARC/1.1\r\n{head}\r\n{block}")
    return dict(zip(_FIELDS, values))


def derived_records(response: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    html = response["payload"] or ""
    title, language = _TITLE.search(html), _LANGUAGE.search(html)
    fields = [("title", unescape(title[1]) if title else None), ("language", language[1] if language else None)]
    fields += [("source-header", line) for line in (response["http_headers"] or "").splitlines() if line.strip()]
    fields += [("outlink", link) for link in dict.fromkeys(unescape("".join(found)).strip() for found in _LINK.findall(html))]
    about = "".join(f"{k}: {_line(v)}\r\n" for k, v in fields if v)
    return [_record(response, "metadata", "application/warc-fields", about),
            _record(response, "conversion", "text/plain; charset=utf-8", "\n".join(b.text for b in text_blocks(html)))]


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f, pa.int64() if f == "content_length" else pa.string()) for f in _FIELDS])
    for part in text_slices(batches, "payload", 4_000_000):
        yield pa.RecordBatch.from_pylist([r for response in part.to_pylist() for r in derived_records(response)], schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each archived response: what is known about it, and its text.

    ``responses`` has record_id, target_uri, date, http_headers,
    payload_digest and payload (HTML). The metadata record holds the page's
    title, language and links and the response's own headers; the conversion
    record holds all visible text. Both name the response they refer to, its
    address, date and payload digest, and have an id that is the same in each
    run. ``record`` is the whole record, headers included. Null and empty
    payloads give records with an empty text; missing headers are left out.
    """
    columns = ["record_id", "target_uri", "date", "http_headers", "payload_digest", "payload"]
    return responses.select(columns).mapInArrow(_derive, _SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one per partition."""
    records.select(F.col("record")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
