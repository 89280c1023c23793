"""The main text of web pages, without what a site repeats on all of them.

Pages of a site share a template: menus, notices, adverts and footers. Each
page is taken apart into elements, whose subtrees are hashed. An element that
recurs in many different surroundings on the same host belongs to the template
and is removed with all it holds. What the markup itself marks as a menu,
footer or advert goes too, which covers hosts with few pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.llm.columns import attach
from labelgraph.llm.page_blocks import PageReader
from labelgraph.llm.url_filter import host_and_path
from labelgraph.session import materialize, new_scratch_folder

PAGES = pa.schema([
    ("page", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("blocks", pa.binary()),
    ("spans", pa.list_(pa.struct([("element", pa.int64()), ("parent", pa.int64()), ("first", pa.int32()),
                                  ("last", pa.int32())])))])
PAGES_DDL = ("page bigint, page_id bigint, url string, blocks binary, "
             "spans array<struct<element: bigint, parent: bigint, first: int, last: int>>")

#: Stands before the text of a main block; other blocks are stored as empty lines.
MAIN = "+"


def signed(value: int) -> int:
    """An unsigned 64-bit hash as a bigint."""
    return value - (1 << 64) if value >> 63 else value


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the pages in ``(page, page_id, url, host, html)`` apart. A page's main blocks are those in its articles,
    or without any in its main part, or else in all of it. ``blocks`` has one line for each block, compressed."""
    for batch in batches:
        for row in range(len(batch)):
            page = batch.slice(row, 1).to_pylist()[0]
            read = PageReader(page["html"] or "", xxhash.xxh3_64_intdigest(page["host"]))
            scope = max(read.scopes, default=0)
            lines = "\n".join(MAIN + text if own == scope >= 0 else "" for text, own in zip(read.texts, read.scopes, strict=True))
            # Surrogates can't be written as UTF-8.
            page["blocks"] = zlib.compress(lines.encode("utf-8", "replace"), 1)
            page["spans"] = [{"element": signed(element), "parent": signed(parent), "first": first, "last": last}
                             for element, parent, first, last in read.spans]
            yield pa.RecordBatch.from_pylist([page], PAGES)


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each page's main blocks that none of its ``cuts`` covers."""
    for batch in batches:
        texts, removed = [], []
        for blocks, cuts in zip(batch["blocks"], batch["cuts"].to_pylist(), strict=True):
            lines = zlib.decompress(blocks.as_buffer()).decode().split("\n")
            n_removed = end = 0
            for cut in sorted(cuts or [], key=lambda cut: cut["first"]):
                start = max(end, cut["first"])
                end = max(end, cut["last"] + 1)
                lines[start:end] = [""] * (end - start)
                n_removed += end - start
            texts.append("\n\n".join(line[len(MAIN):] for line in lines if line))
            removed.append(n_removed)
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                          pa.array(removed, pa.int64())], ["page_id", "url", "text", "n_template"])


def template_elements(spans: DataFrame, least_places: int) -> DataFrame:
    """``(element, n)``: elements found within at least ``least_places`` different ones, and their number of rows."""
    places = spans.groupBy("element", "parent").agg(F.count("*").alias("n"))
    return (places.groupBy("element").agg(F.count("*").alias("places"), F.sum("n").alias("n"))
            .where(F.col("places") >= least_places).select("element", "n"))


def main_text(pages: DataFrame, least_places: int = 10) -> DataFrame:
    """``(page_id, url, text, n_template)`` for every row of ``pages(page_id, url, html)``.

    ``text`` has the blocks of the article in page order with an empty line
    between them: character references are decoded, and white space within a
    block is one space. It is empty for a null or empty page. ``n_template`` is
    the number of blocks that were removed because they belong to the template.

    An element belongs to the template of its host if its subtree of tags and
    text recurs within ``least_places`` elements that differ from each other.
    Copies of a whole page count once, and an element with more than half of a
    page's text is never removed. Inside an article only containers can belong
    to the template: a paragraph, heading, list or table that many articles
    quote stays. Urls without a host count as one site. Repeated rows and null
    ids come back as they are; other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    host, _ = host_and_path(F.col("url"))
    rows = pages.select(F.monotonically_increasing_id().alias("page"), "page_id", "url", host.alias("host"), "html")
    read = materialize(rows.mapInArrow(read_pages, PAGES_DDL), new_scratch_folder(spark, "page-blocks"))
    spans = read.select("page", F.explode("spans").alias("span")).select("page", "span.*")
    template = materialize(template_elements(spans, least_places), new_scratch_folder(spark, "template"))
    cuts = (attach(spans.drop("parent"), template, "element", "n")
            .groupBy("page").agg(F.collect_list(F.struct("first", "last")).alias("cuts")))

    return (read.drop("spans").join(cuts, "page", "left").select("page_id", "url", "blocks", "cuts")
            .mapInArrow(join_blocks, "page_id bigint, url string, text string, n_template bigint"))
