"""Main text extraction from web pages by per-host template inference (ExAlg; Arasu and Garcia-Molina, 2003).

Tokens generated by the same template fragment occur equally often on every page: they share an *occurrence vector*.
The vectors are never materialized. Each is reduced to a sum of hashes, which supports partial aggregation, so a
skewed host with a third of all pages costs no more per page than any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)

from tablewright.llm import arrays
from tablewright.llm.html_article import extract_article_text
from tablewright.llm.html_template import Template, TokenClass
from tablewright.llm.html_tokens import ROOT_ROLE, tokenize
from tablewright.llm.urls import parse_url_parts
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.sources.scratch import store, materialize_result

_TOKEN_STATS_FIELDS = ("role", "count", "rank", "prose")


def infer_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.2,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Infer each host's template from all of its pages and return ``host, classes``.

    ``classes`` holds the frequent equivalence classes as structs with the fields of ``TokenClass``. A class is
    frequent if it appears on at least ``min_pages`` pages and ``min_share`` of the host's pages. A template is
    therefore never larger than ``1 / min_share`` average pages. Pages without a host have no template.
    """
    return materialize_result(
        pages.sparkSession,
        lambda: _build_templates(pages, min_pages, min_share, url, html),
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each row's ``key``, ``url`` and article ``text``, with one block per line in document order.

    Excludes the host's template text, slots outside the article container, repeated records such as comments, and
    elements marked up as menus, ads, forms or similar boilerplate. If a host has no template, extraction relies on
    the page's markup alone. ``templates`` are inferred from ``pages`` unless provided.

    A page that is null, empty or has no article yields an empty string. Every row is processed, including
    duplicates and rows with no key or URL. Other columns are ignored.
    """
    if templates is None:
        templates = infer_templates(pages, url=url, html=html)
    with_host_df = pages.select(
        col(key).alias("key"),
        col(url).alias("url"),
        make_valid_utf8(parse_url_parts(url)["host"]).alias("host"),
        make_valid_utf8(coalesce(html, lit(""))).alias("html"),
    )
    template_bytes = 96 * size("classes") + 16 * size(flatten("classes.roles"))
    joined_df = broadcast_or_salt(
        with_host_df, Lookup(templates, "host", "left"), template_bytes
    )
    output_schema = with_host_df.select("key", "url", col("html").alias("text")).schema
    return joined_df.mapInArrow(_extract_text_batches, output_schema).toDF(
        key, url, "text"
    )


def _build_templates(
    pages: DataFrame, min_pages: int, min_share: float, url: str, html: str
) -> DataFrame:
    with_host_df = pages.select(
        parse_url_parts(url)["host"].alias("host"),
        F.hash(url, html).alias("page"),
        col(html).alias("html"),
    )
    stats_schema = (
        f"array<struct<{', '.join(f'{field}: long' for field in _TOKEN_STATS_FIELDS)}>>"
    )
    page_stats_df = with_host_df.filter("host != '' and html != ''").withColumn(
        "census", arrays.map_text_batches(_compute_token_stats, "html", stats_schema)
    )
    token_stats_df = (
        page_stats_df.select("host", "page", inline("census"))
        .groupBy("host", "role")
        .agg(
            F.count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            F.sum(F.hash("page", "count")).alias("vector"),
            F.sum("rank").alias("rank"),
            (F.sum("prose") / F.sum("count")).alias("prose"),
        )
    )
    frequent_df = store(token_stats_df.filter(col("pages") >= min_pages))
    hosts_df = frequent_df.filter(col("role") == ROOT_ROLE).select(
        "host", col("pages").alias("host_pages")
    )
    shares_df = broadcast_or_salt(frequent_df, Lookup(hosts_df, "host")).withColumn(
        "share", expr("pages / host_pages")
    )

    by_class = shares_df.filter(col("share") >= min_share).groupBy(
        "host", "vector", "occurrences", "pages", "share"
    )
    classes_df = by_class.agg(
        sort_array(collect_list(struct("rank", "role", "prose"))).alias("tokens")
    )
    class_struct = expr(
        "struct(pages, share, occurrences > pages AS repeats, tokens.role AS roles, tokens.prose AS prose)"
    )
    return classes_df.groupBy("host").agg(
        sort_array(collect_list(class_struct)).alias("classes")
    )


def _compute_token_stats(htmls: pa.Array) -> pa.Array:
    """Return the role, count, first-occurrence rank and prose length of each distinct token on each page."""
    stats = []
    for html in htmls.to_pylist():
        tokens, prose = tokenize(html), Counter()
        for token in tokens:
            if token.prose:
                prose[token.holder.role] += token.prose
        counts = Counter(token.role for token in tokens)
        stats.append(
            [
                (role, count, rank, prose.get(role, 0))
                for rank, (role, count) in enumerate(counts.items())
            ]
        )
    return pa.array(
        stats, pa.list_(pa.struct(dict.fromkeys(_TOKEN_STATS_FIELDS, pa.int64())))
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        template_cache: dict[str, Template] = {}
        texts = []
        for host, html, classes in zip(
            batch["host"].to_pylist(), batch["html"], batch["classes"], strict=True
        ):
            if host not in template_cache:
                template_cache[host] = Template(
                    TokenClass(**fields) for fields in classes.as_py() or ()
                )
            texts.append(
                extract_article_text(
                    template_cache[host], tokenize(html.as_py())
                ).encode()
            )
        yield batch.select(["key", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
