"""Derive metadata and plain-text records from archived web responses.

Each WARC response yields a ``metadata`` record with what is known about the source (status, HTTP headers,
digests) and, if it is a text, a ``conversion`` record with the plain text. Both refer to the response, keep its
address, date and digest, and name each other.
"""

from __future__ import annotations

import gzip
import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.work import map_batches

# Of a head, only the title could pass for text of the page; the tags that end a head may be left out.
_HIDDEN = re.compile(
    r"<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<title\b(?:.*?</title\s*>|.*?(?=</head\b|<body\b|\Z))|<!--.*?(?:-->|\Z)",
    re.I | re.S,
)
# The rest of a tag. A ">" inside a quoted value does not end it.
_REST = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul)\b" + _REST,
    re.I,
)
_TAG = re.compile(r"</?[a-z!]" + _REST, re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_CHUNK = re.compile(rb"([0-9a-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
# Registered codings that are not unpacked here. Other names, such as "utf-8", are mistakes of servers and change nothing.
_PACKED = {"br", "zstd", "dcb", "dcz", "compress", "x-compress", "exi", "pack200-gzip", "aes128gcm"}


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block of the layout."""
    page = _TAG.sub("", _BREAK.sub("\n", re.sub(r"\s+", " ", _HIDDEN.sub(" ", page))))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(page))).strip()


def digest(data: bytes) -> str:
    """SHA-1 in the form WARC uses."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields and body of an HTTP response; a block without a head is all body."""
    head, blank, body = block.partition(b"\r\n\r\n")
    if not block.startswith(b"HTTP/") or not blank:
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [line.partition(":")[::2] for line in lines if ":" in line]
    return status, [(name.strip(), value.strip()) for name, value in fields], body


def _join_chunks(body: bytes) -> bytes:
    """Body of a chunked transfer; a body cut short gives what it has, one without chunks stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end() : end])
        if end == size.end() or end >= len(body):
            break
        if not b"\r\n".startswith(body[end : end + 2]):
            return body
        at = end + 2
    return b"".join(parts) if parts else body


def _unpack(fields: dict[str, str], body: bytes) -> bytes | None:
    """Body without its transfer and content codings, the last one first; None if one cannot be unpacked."""
    codings = ",".join(fields.get(name, "") for name in ("content-encoding", "transfer-encoding")).lower()
    for coding in reversed([c.strip() for c in codings.split(",")]):
        if coding == "chunked":
            body = _join_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            try:
                body = zlib.decompress(body, 47)
            except zlib.error:
                return None
        elif coding in _PACKED:
            return None
    return body


def _body_text(fields: dict[str, str], body: bytes) -> str | None:
    """Plain text of a text body; None for other types and for bodies that cannot be unpacked."""
    kind = fields.get("content-type", "text/html").lower()
    if not kind.startswith(("text/", "application/xhtml")):
        return None
    body = _unpack(fields, body)
    if body is None:
        return None
    named = re.search(r"charset=[\"']?([\w-]+)", kind)
    try:
        text = body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return plain_text(text) if "html" in kind else text


def _derive(headers: dict[str, str], block: bytes) -> list[dict]:
    """The records that one response yields."""
    source = headers.get("WARC-Record-ID")
    name = source or digest(block)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{kind}')}>" for kind in ("metadata", "conversion")}
    status, fields, body = split_response(block)
    text = _body_text({n.lower(): v for n, v in fields}, body)
    payload = headers.get("WARC-Payload-Digest") or digest(body)
    facts = [("http-status", status.partition(" ")[2]), *((f"http-header-{n.lower()}", v) for n, v in fields)]
    facts += [("source-payload-digest", payload), ("source-block-digest", headers.get("WARC-Block-Digest") or digest(block))]
    if text is not None:
        facts.append(("conversion-record", ids["conversion"]))
    contents = {"metadata": ("application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in facts if v))}
    if text is not None:
        contents["conversion"] = ("text/plain; charset=utf-8", text)
    records = []
    for kind, (content_type, content) in contents.items():
        data = content.encode("utf-8", "replace")
        own = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Refers-To": source,
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Refers-To-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Refers-To-Date": headers.get("WARC-Date"),
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        if kind == "conversion":
            own["WARC-Concurrent-To"] = ids["metadata"]
        records.append(
            {
                "record_id": ids[kind],
                "type": kind,
                "refers_to": source,
                "target_uri": headers.get("WARC-Target-URI"),
                "source_digest": payload,
                "headers": {k: v for k, v in own.items() if v},
                "content": data.decode("utf-8"),
            }
        )
    return records


_RECORD = pa.schema(
    [(c, pa.string()) for c in ("record_id", "type", "refers_to", "target_uri", "source_digest")]
    + [("headers", pa.map_(pa.string(), pa.string())), ("content", pa.string())]
)


def derive_records(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Metadata and conversion records for every WARC response.

    ``responses`` has ``headers`` (map of WARC header fields) and ``block`` (binary, the HTTP response). Rows whose
    ``WARC-Type`` is another one yield nothing. Result: the columns ``keep`` of the response, ``record_id``, ``type``,
    ``refers_to``, ``target_uri``, ``source_digest``, ``headers`` (all fields of the new record) and ``content``. A null
    block counts as empty; a response without an id leaves ``refers_to`` null, and its records are named after
    its content. Equal responses yield equal records.
    """
    kept = [f for f in responses.schema if f.name in keep]
    source = responses.filter(F.coalesce(F.col("headers")["WARC-Type"], F.lit("response")) == "response")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, records = [], []
            for i, (headers, block) in enumerate(zip(batch.column("headers"), batch.column("block"))):
                found = _derive(dict(headers.as_py() or ()), block.as_py() or b"")
                records += found
                at += [i] * len(found)
            derived = pa.RecordBatch.from_pylist(records, _RECORD)
            carried = [batch.column(f.name).take(pa.array(at, pa.int64())) for f in kept]
            yield pa.RecordBatch.from_arrays([*carried, *derived.columns], [*(f.name for f in kept), *_RECORD.names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    fields += [f"{c} string" for c in _RECORD.names[:5]] + ["headers map<string,string>", "content string"]
    return map_batches(source.select(*[f"`{f.name}`" for f in kept], "headers", "block"), step, ", ".join(fields))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files, one per partition, to a new folder on any storage.

    Every record is a gzip member of its own, so readers can start at any of them. ``path`` is an absolute path or a URI that
    every executor reaches. A file gets its name when it is complete; a repeated task replaces its own.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        storage, folder = fs.FileSystem.from_uri(path)
        storage.create_dir(folder, recursive=True)
        target = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        partial, n = f"{target}.{uuid.uuid4().hex}.part", 0
        with storage.open_output_stream(partial, compression=None) as file:
            for batch in batches:
                for headers, content in zip(batch.column("headers"), batch.column("content")):
                    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.as_py())
                    record = f"WARC/1.1\r\n{lines}\r\n{content.as_py() or ''}\r\n\r\n"
                    file.write(gzip.compress(record.encode("utf-8"), mtime=0))
                    n += 1
        storage.move(partial, target)
        yield pa.RecordBatch.from_pydict({"n": [n]})

    map_batches(records.select("headers", "content"), step, "n long").agg(F.sum("n")).collect()
