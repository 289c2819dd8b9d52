"""WARC records of fetched pages, and the metadata and plain-text records derived from them."""

from __future__ import annotations

import re
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.text import strings

#: Columns of a record, named after its header fields; ``block`` is its content.
RECORD = ("warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest",
          "payload_digest", "block")

#: A tag starts where a letter or one of ``/!?`` follows; any other ``<`` is text. A ``>`` in a quoted value does not end it.
TAG = re.compile(r"""<(?=[A-Za-z/!?])(?:!--|[/!?]?([A-Za-z][A-Za-z0-9]*+)?(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+>?)""")
CLOSE = {name: re.compile(f"</{name}[^>]*>?", re.IGNORECASE) for name in ("script", "style", "title", "template")}
ATTRIBUTE = re.compile(r"""(?<=[\s"'/])([^\s"'>/=]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
LINES = frozenset("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                  "header hr li main nav ol p pre section table td th tr ul".split())


def page_content(html: str) -> tuple[str, str, list[str]]:
    """Title, visible text with one line per block element, and link targets of a page, in one pass."""
    title, parts, links, at = "", [], [], 0
    while (tag := TAG.search(html, at)) is not None:
        parts.append(html[at:tag.start()])
        name = (tag[1] or "").lower()
        at = tag.end()
        if tag[0].startswith("<!--"):
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
        elif name in CLOSE and not tag[0].startswith("</"):
            end = CLOSE[name].search(html, at)
            if name == "title" and not title:
                title = " ".join(unescape(html[at:end.start() if end else len(html)]).split())
            at = end.end() if end else len(html)
        elif name in LINES:
            parts.append("\n")
        elif name == "a":
            targets = (a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(tag[0]) if a[1].lower() == "href")
            links += [unescape(target) for target in islice(targets, 1)]
    parts.append(html[at:])
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return title, "\n".join(line for line in lines if line), links


def page_contents(html: str | Column) -> Column:
    """Column of ``(title, text, links)`` of each whole page; null reads as empty."""

    def contents(batch: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("title", "text", "links"), page_content(value))) for value in strings(batch)],
                        pa.struct([("title", pa.string()), ("text", pa.string()), ("links", pa.list_(pa.string()))]))

    return F.arrow_udf(contents, "struct<title:string,text:string,links:array<string>>").asNondeterministic()(html)


def _urn(*parts: Column) -> Column:
    """A record id that is the same on every run: a name-based UUID of ``parts``."""
    digest = F.sha1(F.concat_ws("\n", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-a$4-$5"), F.lit(">"))


def _digest(value: Column) -> Column:
    return F.concat(F.lit("sha1:"), F.sha1(value.cast("binary")))


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value, r"[\r\n]+", " ")


def responses(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html",
              date: str = "1970-01-01T00:00:00Z", status: str = "HTTP/1.1 200 OK",
              content_type: str = "text/html; charset=utf-8") -> DataFrame:
    """One response record per fetched page, with ``key`` and the page's ``http_headers`` and ``payload``.

    ``date`` stands for pages whose fetch time is not known. Nulls read as empty.
    """
    payload = F.coalesce(F.col(body), F.lit(""))
    uri = F.coalesce(F.col(url), F.lit(""))
    length = F.octet_length(payload).cast("string")
    headers = F.concat(F.lit(f"{status}\r\nContent-Type: {content_type}\r\nContent-Length: "), length)
    block = F.concat(headers, F.lit("\r\n\r\n"), payload)
    return pages.select(
        F.col(key), F.lit("response").alias("warc_type"), _urn(F.lit("response"), F.col(key).cast("string"), uri).alias("record_id"),
        F.lit(None).cast("string").alias("refers_to"), uri.alias("target_uri"), F.lit(date).alias("date"),
        F.lit("application/http; msgtype=response").alias("content_type"), _digest(block).alias("block_digest"),
        _digest(payload).alias("payload_digest"), headers.alias("http_headers"), payload.alias("payload"))


def derivatives(records: DataFrame, key: str = "page_id") -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response record, with ``key`` and the RECORD columns.

    Both name the response in ``refers_to`` and keep its address and date. The metadata lists the
    response's digests, its HTTP headers as received, the page's title and its links; the conversion
    is the page's visible text and has a digest of its own. Pages without text get an empty
    conversion. Repeated responses yield repeated records; other columns are left out.
    """
    page = F.col("page")
    lines = F.concat(
        F.array(F.concat(F.lit("source-payload-digest: "), F.col("payload_digest")),
                F.concat(F.lit("source-block-digest: "), F.col("block_digest"))),
        F.transform(F.split("http_headers", "\r\n"), lambda h: F.concat(F.lit("source-header: "), h)),
        F.array(F.concat(F.lit("title: "), _one_line(page["title"]))),
        F.transform(page["links"], lambda link: F.concat(F.lit("outlink: "), _one_line(link))))
    metadata = F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("content_type"),
                        F.concat(F.array_join(lines, "\r\n"), F.lit("\r\n")).alias("block"))
    conversion = F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                          page["text"].alias("block"))
    made = (records.withColumn("page", page_contents("payload"))
            .select(key, "record_id", "target_uri", "date", F.explode(F.array(metadata, conversion)).alias("made")))
    block = F.col("made.block")
    return made.select(
        key, F.col("made.warc_type"), _urn(F.col("made.warc_type"), F.col("record_id")).alias("record_id"),
        F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("made.content_type"),
        _digest(block).alias("block_digest"), _digest(block).alias("payload_digest"), block.alias("block"))


def as_warc(records: DataFrame) -> DataFrame:
    """Column ``value`` with each record's text, up to the last line end of its closing blank lines.

    ``write_warc`` adds that line end.
    """
    fields = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
              "WARC-Payload-Digest": "payload_digest", "Content-Type": "content_type"}
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{n}: "), F.col(c)) for n, c in fields.items()],
                         F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    return records.select(F.concat(header, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n")).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files, one per partition, into the new folder ``path``."""
    as_warc(records).write.option("lineSep", "\r\n").text(path, compression="gzip")
