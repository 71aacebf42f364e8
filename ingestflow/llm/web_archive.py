"""Derive metadata and plain-text records from web-archive (WARC) responses."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--|<(script|style|template|noscript)\b", re.I)
_HIDDEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript")}
_HIDDEN_END["--"] = re.compile("-->")
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|"
                    r"figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|table|"
                    r"td|th|title|tr|ul)\b", re.I)
_HREF = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_TITLE_END = re.compile(r"</title\s*>", re.I)


def _visible(markup: str) -> str:
    """The markup without comments, scripts and the like. What never ends is left as it is, and its end
    is looked for only once."""
    kept, done, endless = [], 0, set()
    for start in _HIDDEN.finditer(markup):
        name = (start[1] or "--").lower()
        if start.start() < done or name in endless:
            continue
        if end := _HIDDEN_END[name].search(markup, start.end()):
            kept.append(markup[done:start.start()])
            done = end.end()
        else:
            endless.add(name)
    return " ".join([*kept, markup[done:]])


def read_page(markup: str) -> tuple[str, str | None, list[str]]:
    """Visible text with a line per block element, title, and links of a page, in one pass over its tags."""
    markup = _visible(markup)
    title, links, text, done = None, [], [], 0
    # Behind the last > no tag ends, so none is looked for.
    for tag in _TAG.finditer(markup, 0, markup.rfind(">") + 1):
        text += [markup[done:tag.start()], "\n" if _BLOCK.match(tag[0]) else ""]
        done = tag.end()
        name = tag[0][1:6].lower()
        if name == "title" and title is None:
            end = _TITLE_END.search(markup, done)
            title = markup[done:end.start()] if end else ""
        elif link := name[0] == "a" and _HREF.match(markup, tag.start()):
            links.append(html.unescape("".join(filter(None, link.groups()))))
    lines = (" ".join(line.split()) for line in html.unescape("".join([*text, markup[done:]])).split("\n"))
    return ("\n".join(line for line in lines if line), " ".join(html.unescape(title).split()) if title else None, links)


def _read_pages(markup: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_page(page) for page in markup], columns=["text", "title", "links"])


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _record_id(*parts: Column) -> Column:
    """A UUID made from what the record is about, the same in every run."""
    d = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(d, i, n) for i, n in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response record.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text), and ``block``, the HTTP status
    line, headers, an empty line and the page. Each result row is one record: ``record_id``,
    ``record_type``, ``refers_to`` (the response's id), ``target_uri``, ``date``, ``content_type``,
    ``block_digest``, ``source_headers`` (``name`` and ``value`` of all the response's HTTP headers in
    their order, names in lower case), ``source_digest`` (of the response's page), ``block``, and
    ``record``: the whole record as it stands in a file. A metadata block lists title, links and the
    source's headers and digest as ``name: value`` lines; a conversion block is the page's visible text.

    A NULL block counts as empty, a block without an empty line as headers only. NULL ids and
    addresses stay NULL and leave their line out. Repeated rows give equal records. Other columns are
    ignored.
    """
    block = F.regexp_replace(F.coalesce("block", F.lit("")), "^\r?\n", "")
    parts = F.split(block, "\r?\n\r?\n", 2)
    head, page = F.get(parts, F.lit(0)), F.coalesce(F.get(parts, F.lit(1)), F.lit(""))
    lines = F.filter(F.split("head", "\r?\n"), lambda line, place: (place > 0) & (F.instr(line, ":") > 0))
    source_headers = F.transform(lines, lambda line: F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
        F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
    read_pages = F.pandas_udf(_read_pages, "text string, title string, links array<string>")
    read = (responses.select("record_id", "target_uri", "date", head.alias("head"), page.alias("page"))
            .withColumn("source_headers", source_headers)
            .withColumn("source_digest", _digest(F.col("page"))).withColumn("read", read_pages("page")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def fields(*given: Column) -> Column:
        return F.concat(*(F.coalesce(x, F.lit("")) for x in given))

    headers = F.array_join(F.transform("source_headers", lambda x: F.concat(
        F.lit("source-header: "), x["name"], F.lit(": "), x["value"], F.lit("\r\n"))), "")
    links = F.array_join(F.transform("read.links", lambda x: F.concat(
        F.lit("outlink: "), F.regexp_replace(x, r"[\r\n]+", " "), F.lit("\r\n"))), "")
    metadata = fields(field("title", F.col("read.title")), headers,
                      field("source-digest", F.col("source_digest")), links)
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("content"), metadata.alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("content"), F.col("read.text").alias("block")))
    records = (read.select("*", F.explode(kinds).alias("new"))
               .select(_record_id(F.coalesce("record_id", F.lit("")), F.coalesce("target_uri", F.lit("")), F.col("new.type")).alias("record_id"),
                       F.col("new.type").alias("record_type"), F.col("record_id").alias("refers_to"), "target_uri",
                       "date", F.col("new.content").alias("content_type"), _digest(F.col("new.block")).alias("block_digest"),
                       "source_headers", "source_digest", F.col("new.block").alias("block")))
    record = F.concat(F.lit("WARC/1.1\r\n"), fields(
        field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-Date", F.col("date")), field("WARC-Block-Digest", F.col("block_digest")),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length("block").cast("string"))),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n"))
    return records.withColumn("record", record)
