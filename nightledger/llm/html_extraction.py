"""Article extraction from web pages, using a wrapper (page template) inferred for each host."""

from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract, xxhash64

from nightledger.llm.batches import Columns, map_chunks, map_groups, map_partitions
from nightledger.llm.html_tokens import tokenize
from nightledger.llm.main_content import article_blocks
from nightledger.llm.wrappers import (
    Term,
    from_json,
    generalize,
    merge_wrappers,
    page_wrapper,
    parse_page,
    to_json,
)
from nightledger.operators.joins import salted_lookup_join
from nightledger.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARTIAL_WRAPPER_SCHEMA = "host string, lot bigint, wrapper string"
# A task flushes its partial wrappers once it has accumulated this many hosts.
_HOSTS_PER_BATCH = 500
_NUM_SPLITS = 512


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host``, along with its readable ``expression`` and its number of ``pages``.

    Pages are never shuffled: each task aligns the pages it reads. The partial wrappers are then merged in a salted
    two-stage aggregation to avoid skew on large hosts. Pages without a URL are grouped under a single host.
    """
    schema = f"{_PARTIAL_WRAPPER_SCHEMA}, expression string, pages bigint"
    partial_df = map_partitions(
        _with_host_and_hash(pages).select("host", "lot", "html"),
        _align_pages,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    salted_df = map_groups(
        partial_df.withColumn("piece", col("lot") % _NUM_SPLITS),
        ["host", "piece"],
        _merge_host_wrappers,
        schema,
    )
    return map_groups(
        salted_df.select(partial_df.columns), ["host"], _merge_host_wrappers, schema
    ).drop("lot")


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract each page's main text, removing boilerplate: menus, headers, footers, sidebars, ads, forms and comments.

    Each page is aligned in full with its host's wrapper, which is inferred from ``pages`` if not provided. The wrapper
    is generalized per page to cover any missing structure, so no page is rejected. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined with newlines. Expects ``page_id``, ``url`` and
    ``html``. Returns one row per input row with ``page_id``, ``url`` and ``text``.

    Null, empty or boilerplate-only pages produce an empty string, and malformed markup is parsed on a best-effort
    basis. If regions tie on text length, the first is chosen. Ids and URLs may be null or duplicated. Empty input
    produces empty output.
    """
    wrappers = materialize(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper"
        )
    )
    joined_df = salted_lookup_join(
        _with_host_and_hash(pages), wrappers, ["host"], spread_by=["lot"]
    )
    return map_chunks(
        joined_df.drop("host", "lot"),
        _extract_chunk_articles,
        "text string",
        keep=["page_id", "url"],
    )


def extract_article(html: str | None, wrapper: Term | None = None) -> str:
    page_tree, texts = parse_page(tokenize(html or ""))
    aligned = generalize(wrapper, page_tree, same_page=True) if wrapper else page_tree
    return "\n".join(texts[block] for block in article_blocks(aligned, texts))


def _with_host_and_hash(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    return pages.select(
        "page_id",
        "url",
        "html",
        host.alias("host"),
        xxhash64("page_id", "url").alias("lot"),
    )


def _align_pages(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    while True:
        hashes, wrappers = {}, {}
        for page in pages:
            host = page["host"]
            page_tree = page_wrapper(tokenize(page["html"] or ""))
            hashes.setdefault(host, page["lot"])
            wrappers[host] = merge_wrappers(
                [wrappers[host], page_tree] if host in wrappers else [page_tree]
            )
            if len(wrappers) >= _HOSTS_PER_BATCH:
                break
        if not wrappers:
            return
        yield {
            "host": list(hashes),
            "lot": list(hashes.values()),
            "wrapper": list(map(to_json, wrappers.values())),
        }


def _merge_host_wrappers(rows: list[dict]) -> Iterator[tuple]:
    rows.sort(key=itemgetter("lot", "wrapper"))
    wrapper = merge_wrappers(from_json(row["wrapper"]) for row in rows)
    yield rows[0]["host"], rows[0]["lot"], to_json(wrapper), str(wrapper), wrapper.pages


def _extract_chunk_articles(chunk: pa.RecordBatch) -> Columns:
    parse_wrapper = cache(from_json)
    pairs = zip(chunk["html"].to_pylist(), chunk["wrapper"].to_pylist())
    return {
        "text": [
            extract_article(html, wrapper and parse_wrapper(wrapper))
            for html, wrapper in pairs
        ]
    }
