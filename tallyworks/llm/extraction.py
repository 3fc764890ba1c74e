"""Main-text extraction for web pages, using wrapper induction over pages from the same host.

Each host's pages are hash-partitioned into cohorts of bounded size, so a hot host is spread across
the cluster and every page contributes to the wrapper applied to it. The article is the part of the
layout whose text is concentrated in varying slots. Menus, ads and comments can also vary between
pages, so elements marked as boilerplate by their tag, class or role are removed first.

A cohort may contain too few pages of a rare layout to detect its template. For hosts with multiple
cohorts, text blocks are therefore first counted by DOM path across all of the host's pages.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.llm.dom import CONTAINER_TAGS, HEADING_TAGS, Node, parse_html
from tallyworks.llm.urls import extract_host
from tallyworks.llm.wrappers import TEMPLATE_SHARE, induce_wrapper
from tallyworks.workspace import materialize

COHORT_PAGES = 24

# Article text must appear on this many pages to count as template, since two may match by chance.
_MIN_PAGES_TO_PRUNE_ARTICLE = 3
# Constant text keeps a small weight so that the article is still found among copies of one page.
_CONSTANT_WEIGHT = 0.1
_TITLE_BONUS = 5

_PAGE_KEYS_SCHEMA = (
    "host string, cohort long, page long, paths array<long>, texts array<long>"
)

# A text block's (DOM path hash, text hash).
_BlockKey = tuple[int, int]


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Replace ``html`` in ``(page_id, url, html)`` rows with the extracted article ``text``.

    Blocks are trimmed, whitespace-normalized and joined with newlines in document order. Null or
    empty HTML yields empty text. A page with no host, or the only page on its host, has no template
    and is extracted from its own structure alone. Identical pages count once in wrapper induction,
    and duplicate rows get identical results.
    """
    rows = pages.select(
        struct("*").dropFields("html").alias("row"),
        coalesce(extract_host(col("url")), lit("")).alias("host"),
        xxhash64("page_id", "url", "html").alias("lot"),
        coalesce("html", lit("")).cast("binary").alias("html"),
    )
    cohort_counts = rows.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("n_cohorts")
    )
    large_hosts = materialize(cohort_counts.filter(col("n_cohorts") > 1), "large-hosts")
    cohort_id = pmod("lot", coalesce("n_cohorts", lit(1)))
    cohorts = rows.join(large_hosts, "host", "left").withColumn("cohort", cohort_id)
    templates = _detect_host_templates(
        cohorts.filter((col("n_cohorts") > 1) & (col("host") != ""))
    )
    schema = StructType([rows.schema["row"]]).add("text", "string")
    extracted = (
        cohorts.unionByName(templates, allowMissingColumns=True)
        .groupBy("host", "cohort")
        .applyInArrow(_extract_cohort_texts, schema)
    )
    return extracted.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def extract_site_texts(
    pages: list[str], template_keys: Collection[_BlockKey] = ()
) -> list[str]:
    """Extract the main text of distinct pages from one site, using any known template keys."""
    trees = [_parse_without_boilerplate(page) for page in pages]
    for tree in trees if template_keys else ():
        for key, block in _iter_keyed_blocks(tree):
            block.is_fixed = key in template_keys
    induce_wrapper(trees)
    return ["\n".join(_extract_article_content(_find_article(tree))) for tree in trees]


def _detect_host_templates(pages: DataFrame) -> DataFrame:
    """Return ``(host, cohort, path, text)`` for the host-wide template keys in each cohort."""
    hashed_pages = pages.select(
        "host", "cohort", xxhash64("html").alias("page"), "html"
    )
    page_keys = materialize(
        hashed_pages.mapInArrow(_extract_block_keys, _PAGE_KEYS_SCHEMA), "block-keys"
    )
    exploded_keys = inline(arrays_zip("paths", "texts")).alias("path", "text")
    distinct_pages = page_keys.select("host", "page", "paths", "texts").distinct()
    # A null text acts as a wildcard, so the same aggregation also counts the pages per path.
    distinct_paths = array_distinct("paths")
    page_counts = (
        distinct_pages.withColumn("paths", concat("paths", distinct_paths))
        .select("host", exploded_keys)
        .groupBy("host", "path", "text")
        .agg(count("*").alias("n_pages"))
    )
    frequent_keys = materialize(
        page_counts.filter(col("n_pages") >= _MIN_PAGES_TO_PRUNE_ARTICLE), "repeated"
    )
    path_totals = (
        frequent_keys.filter(col("text").isNull())
        .drop("text")
        .toDF("host", "path", "n_filled")
    )
    template_keys = (
        frequent_keys.filter(col("text").isNotNull())
        .join(path_totals, ["host", "path"])
        .filter(col("n_pages") >= TEMPLATE_SHARE * col("n_filled"))
    )
    cohort_keys = page_keys.select("host", "cohort", exploded_keys)
    matched_keys = cohort_keys.join(
        materialize(template_keys, "fixed"), ["host", "path", "text"], "left_semi"
    )
    return materialize(matched_keys.distinct(), "templates")


def _extract_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = (
            _parse_without_boilerplate(html.as_py().decode(errors="replace"))
            for html in batch["html"]
        )
        keys_per_page = [
            sorted({key for key, _ in _iter_keyed_blocks(tree)}) for tree in trees
        ]
        result = batch.drop_columns("html")
        for i, name in enumerate(("paths", "texts")):
            hashes = [[key[i] for key in page_keys] for page_keys in keys_per_page]
            result = result.append_column(name, pa.array(hashes, pa.list_(pa.int64())))
        yield result


def _iter_keyed_blocks(
    node: Node, path_hash: int = 0
) -> Iterator[tuple[_BlockKey, Node]]:
    """Yield ``(key, block)`` for each text block under a node.

    Unnamed containers may define the layout, so their sibling position is part of the path.
    """
    unnamed_counts = Counter()
    for child in node.children:
        if child.text:
            yield (path_hash, _hash(child.text)), child
        else:
            unnamed_counts[child.label] += (
                child.tag in CONTAINER_TAGS and len(child.label) == 1
            )
            yield from _iter_keyed_blocks(
                child, _hash(f"{path_hash}{child.label}{unnamed_counts[child.label]}")
            )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _extract_cohort_texts(rows: pa.Table) -> pa.Table:
    template_rows, rows = rows.filter(rows["html"].is_null()), rows.filter(
        rows["html"].is_valid()
    )
    template_keys = set(
        zip(
            template_rows["path"].to_pylist(),
            template_rows["text"].to_pylist(),
            strict=True,
        )
    )
    pages = [html.decode(errors="replace") for html in rows["html"].to_pylist()]
    distinct_pages = sorted(set(pages))
    text_by_page = {}
    for site_pages in (
        [distinct_pages]
        if rows["host"][0].as_py()
        else [[page] for page in distinct_pages]
    ):
        text_by_page.update(
            zip(site_pages, extract_site_texts(site_pages, template_keys), strict=True)
        )
    return pa.table(
        {"row": rows["row"], "text": [text_by_page[page] for page in pages]}
    )


def _parse_without_boilerplate(html: str) -> Node:
    tree = parse_html(html)
    _remove_boilerplate(tree, _count_plain_chars(tree), in_article=False)
    return tree


def _remove_boilerplate(node: Node, page_chars: int, in_article: bool) -> None:
    """Remove boilerplate elements in place, keeping article headings and whole-page wrappers."""
    retained = []
    for child in node.children:
        if not child.is_furniture or _is_page_wrapper(child, page_chars):
            if child.children:
                _remove_boilerplate(child, page_chars, in_article or _is_article(child))
            retained.append(child)
        elif in_article and "header" in child.label:
            retained += [
                descendant
                for descendant in child.walk()
                if descendant.tag in HEADING_TAGS
            ]
    node.children = retained


def _is_page_wrapper(node: Node, page_chars: int) -> bool:
    """Return whether a node wraps the page, e.g. a ``<form>`` or ``<div class="has-sidebar">``."""
    if 2 * _count_plain_chars(node) <= page_chars or node.tag not in CONTAINER_TAGS:
        return False
    return any(descendant.tag in ("h1", "main") for descendant in node.walk())


def _find_article(tree: Node) -> Node:
    """Return the best ``<article>`` if substantial, otherwise the innermost dominant container."""
    articles = [
        node
        for node in tree.walk()
        if node.tag == "article" and _content_weight(node) > 0
    ]
    best = max(
        articles,
        key=lambda node: _count_plain_chars(node) * _title_bonus(node),
        default=None,
    )
    if best and 5 * _content_weight(best) * _title_bonus(best) >= _content_weight(tree):
        return best
    node = next(
        (
            node
            for node in tree.walk()
            if node.tag == "main" and _content_weight(node) > 0
        ),
        tree,
    )
    while child := _dominant_child(node):
        node = child
    return node


def _dominant_child(node: Node) -> Node | None:
    """Return the child container that holds the article, or None if no single child does."""
    containers = [child for child in node.children if _is_block_container(child)]
    if not containers:
        return None
    best = max(
        containers, key=lambda child: _content_weight(child) * _title_bonus(child)
    )
    siblings = {child.slot: child for child in node.children if child is not best}
    if best.slot in siblings:
        return None
    prose_siblings = [
        child for child in siblings.values() if child.tag in ("p", "h1", "h2")
    ]
    if (
        any(child.slot.varying_chars for child in prose_siblings)
        and _title_bonus(best) == 1
    ):
        return None
    return (
        best
        if _content_weight(best) * _title_bonus(best)
        > sum(map(_content_weight, siblings.values()))
        else None
    )


def _title_bonus(node: Node) -> int:
    """Return a score multiplier for a leading page-specific heading, which comment threads lack."""
    blocks = (
        descendant
        for descendant in node.walk()
        if descendant.text or descendant.tag in ("h1", "h2")
    )
    leading_blocks = list(islice(blocks, 4))
    has_title = any(
        not block.text and block.slot.varying_chars for block in leading_blocks[:-2]
    )
    return _TITLE_BONUS if has_title else 1


def _is_block_container(node: Node) -> bool:
    """Return whether a node is a container, excluding unnamed ones that act as paragraphs."""
    if node.tag not in CONTAINER_TAGS or not node.children:
        return False
    return len(node.label) > 1 or any(slot.children for slot in node.slot.children)


def _extract_article_content(article: Node) -> list[str]:
    """Return the article's text blocks, excluding template text and link lists."""
    if not _content_weight(article):
        return []
    blocks = list(_iter_content_blocks(article))
    cohort_template = [
        b
        for b in blocks
        if b.slot.template.get(b.text, 0) >= _MIN_PAGES_TO_PRUNE_ARTICLE
    ]
    # If most blocks and most characters are constant, the pages are duplicates of one article.
    if (
        2 * len(cohort_template) > len(blocks)
        and article.slot.constant_chars > article.slot.varying_chars
    ):
        return [block.text for block in blocks]
    template_blocks = set(cohort_template)
    # Apply the same exemption to pages that are mostly constant only by the host-wide counts.
    host_template = [block for block in blocks if block.is_fixed]
    if 2 * len(host_template) <= len(blocks) or 2 * sum(
        map(_count_plain_chars, host_template)
    ) <= _count_plain_chars(article):
        template_blocks.update(host_template)
    return [block.text for block in blocks if block not in template_blocks]


def _iter_content_blocks(node: Node) -> Iterator[Node]:
    for child in node.children:
        if child.text:
            yield child
        elif child.tag not in ("ul", "ol", "div") or _count_plain_chars(child):
            yield from _iter_content_blocks(child)


def _is_article(node: Node) -> bool:
    return node.tag in ("article", "main")


def _content_weight(node: Node) -> float:
    return node.slot.varying_chars + _CONSTANT_WEIGHT * node.slot.constant_chars


def _count_plain_chars(node: Node) -> int:
    return sum(descendant.n_plain for descendant in node.walk())
