"""Extract the main text of web pages using a wrapper inferred for each host (see ``wrappers``).

A wrapper is inferred from all of a host's articles. For each text block, it records whether the text is
static and how much prose and link text it contains. The container with the most variable prose is selected
as the article, which works even for short articles and for sites without semantic markup.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.batches import rebatch_by_bytes
from filmlake.llm.corpus import hash_bucket, stored
from filmlake.llm.html_tree import HEADINGS, TEXT, Node, parse
from filmlake.llm.wrappers import (
    Term,
    dumps,
    generalize,
    loads,
    match_wrapper,
    build_wrapper,
)
from filmlake.operators.bounded import (
    MAX_BROADCAST_BYTES,
    collect_bounded,
    fits_broadcast,
)
from filmlake.operators.joins import copartition_and_sort

FAN_IN = 256

_ARTICLE_TAGS = frozenset(["article", "main"])
_CONTAINER_TAGS = frozenset("body main article div td".split())
_MIN_TEMPLATE_PAGES = 3
_MAX_LINK_SHARE = 0.8
# Static text gets a small weight to handle hosts whose pages all contain the same article.
_FIXED_TEXT_WEIGHT = 0.05
_SLICE_BYTES = 2**20
_WRAPPER_CACHE_BYTES = 2**23


def extract_main_text(
    pages: DataFrame, fan_in: int = FAN_IN, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text consists of the article's blocks, including the headline, joined by single spaces in document
    order. It is empty if no article is found, e.g. for null html. If the url is null or has no host, only
    the page's own markup is used. Duplicate rows are preserved.
    """
    return apply_wrappers(
        pages, stored(infer_wrappers(pages, fan_in), "wrappers"), broadcast_bytes
    )


def infer_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return one ``(host, wrapper)`` row per host. Use ``wrappers.loads`` to deserialize the wrapper.

    Pages are deduplicated by article content so that repeated articles are not mistaken for template text.
    Only per-page wrappers are shuffled, not the page text. They are merged by tree aggregation in hash
    order, with up to roughly ``fan_in`` per group. This spreads large hosts across many tasks and makes
    the result independent of the input partitioning.
    """

    def build_page_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html", _SLICE_BYTES):
            roots = map(parse, batch["html"].to_pylist())
            content_hashes, page_wrappers = zip(
                *((_content_hash(root), dumps(build_wrapper(root))) for root in roots)
            )
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "content": content_hashes,
                    "wrapper": page_wrappers,
                }
            )

    num_buckets = max(1, math.ceil(pages.count() / fan_in))
    wrappers_df = (
        pages.select(_host(), _html())
        .filter("host is not null and html != ''")
        .mapInArrow(build_page_wrappers, "host string, content binary, wrapper string")
        .groupBy("host", "content")
        .agg(F.min("wrapper").alias("wrapper"))
        .select("host", hash_bucket(num_buckets, "content").alias("lane"), "wrapper")
    )
    while num_buckets > 1:
        num_buckets = math.ceil(num_buckets / max(2, fan_in))
        wrappers_df = _merge_lanes(wrappers_df).withColumn(
            "lane", F.col("lane") % num_buckets
        )
    return _merge_lanes(wrappers_df).drop("lane")


def apply_wrappers(
    pages: DataFrame, wrappers: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Extract text using existing wrappers, falling back to a salted shuffle if they are too large to broadcast.

    In both cases, a wrapper is sent once per task rather than once per page.
    """
    pages_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), _html(), _host()
    )
    can_broadcast, num_hosts = wrappers.agg(
        fits_broadcast(F.concat("host", "wrapper"), broadcast_bytes), F.count("*")
    ).first()
    if can_broadcast:
        wrappers_by_host = {
            row["host"]: row["wrapper"]
            for row in collect_bounded(wrappers, num_hosts).to_pylist()
        }
        input_df = pages_df.withColumns(
            {"wrapper": F.lit(None).cast("string"), "from_table": F.lit(False)}
        )
    else:
        wrappers_by_host = {}
        input_df = copartition_and_sort(
            pages_df,
            wrappers.withColumn("html", F.lit("")),
            on=["host"],
            spread_by=["page_id", "url"],
        )
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(wrappers_by_host)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = _WrapperCache(broadcast_wrappers.value)
        for batch in rebatch_by_bytes(batches, "html", _SLICE_BYTES):
            texts = []
            for host, page, wrapper in zip(
                *(batch[name].to_pylist() for name in ("host", "html", "wrapper"))
            ):
                if wrapper is None:
                    texts.append(extract_page_text(page, cache.get(host)))
                else:
                    cache = _WrapperCache({host: wrapper})
            page_batch = batch.select(["page_id", "url"]).filter(
                pc.invert(batch["from_table"])
            )
            yield page_batch.append_column("text", pa.array(texts, pa.string()))

    return input_df.mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )


def extract_page_text(page: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    root = parse(page)
    terms = match_wrapper(wrapper, root)
    container, regions = _find_article_regions(root, terms)
    # Treat static text inside the article as template text only if the article varies across pages.
    has_variable_text = any(
        _count_prose_chars(terms[node], 0)
        for region in regions
        for node in region.outside_furniture()
    )
    # Base the template threshold on the pages that use this layout, which may be a small subset of the host's.
    container = _find_main_section(container, regions, terms)
    layout = (
        container
        if container.pages >= _MIN_TEMPLATE_PAGES and _count_prose_chars(container, 0)
        else terms[root]
    )
    template_threshold = (
        max(_MIN_TEMPLATE_PAGES, layout.pages / 2) if has_variable_text else math.inf
    )

    def iter_content_blocks(region: Node) -> Iterator[str]:
        parent_tags = {}
        for node in region.outside_furniture():
            for child in node.children:
                parent_tags[child] = node.tag
            if node.tag == TEXT and _is_content(
                terms[node], parent_tags[node], template_threshold
            ):
                yield node.text

    return " ".join(
        block
        for region in [*_find_headline(root, regions, terms), *regions]
        for block in iter_content_blocks(region)
    )


class _WrapperCache:
    """LRU cache of wrappers keyed by host. Wrappers are deserialized on first access and again after eviction."""

    def __init__(self, serialized_wrappers: dict[str, str]):
        self._texts, self._bytes = serialized_wrappers, 0
        self._loaded: OrderedDict[str, Term] = OrderedDict()
        self._room = _WRAPPER_CACHE_BYTES + max(
            map(len, serialized_wrappers.values()), default=0
        )

    def get(self, host: str | None) -> Term | None:
        if host not in self._texts:
            return None
        if host not in self._loaded:
            self._bytes += len(self._texts[host])
            while self._bytes > self._room:
                self._bytes -= len(self._texts[self._loaded.popitem(last=False)[0]])
            self._loaded[host] = loads(self._texts[host])
        self._loaded.move_to_end(host)
        return self._loaded[host]


def _find_article_regions(
    root: Node, terms: dict[Node, Term]
) -> tuple[Term, list[Node]]:
    """Return the highest-scoring container's term and the nodes that contain the article.

    Prefer the enclosing ``article``, then ``main``. If the page has neither, use all nodes matching the term.
    """
    nodes = list(root.outside_furniture())
    scores, best_terms, lengths = {}, {}, {}
    for node in reversed(nodes):
        term, length = terms[node], len(node.text)
        score = (
            _count_prose_chars(term, _FIXED_TEXT_WEIGHT) / term.count
            if node.tag in _CONTAINER_TAGS
            else -1
        )
        for child in node.children:
            if not child.furniture:
                length += lengths[child]
                if scores[child] > score:
                    score, term = scores[child], best_terms[child]
        scores[node], best_terms[node], lengths[node] = score, term, length

    if article_nodes := [node for node in nodes if node.tag in _ARTICLE_TAGS]:
        region = max(
            article_nodes,
            key=lambda node: (scores[node], node.tag == "article", lengths[node]),
        )
        return best_terms[region], [region]
    return best_terms[root], [node for node in nodes if terms[node] is best_terms[root]]


def _find_outermost_articles(root: Node) -> list[Node]:
    articles, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag in _ARTICLE_TAGS:
            articles.append(node)
        else:
            stack.extend(
                child for child in reversed(node.children) if not child.furniture
            )
    return articles


def _content_hash(root: Node) -> bytes:
    """Hash the non-boilerplate text of the ``article`` and ``main`` elements, or of the whole page if it has none."""
    texts = (
        node.text
        for region in _find_outermost_articles(root) or [root]
        for node in region.outside_furniture()
    )
    return xxhash.xxh64_digest("\n".join(texts).encode())


def _find_headline(
    root: Node, regions: list[Node], terms: dict[Node, Term]
) -> list[Node]:
    """Find the last ``h1`` with variable text before the article, unless the article has its own ``h1``."""
    if any(
        node.tag == "h1" for region in regions for node in region.outside_furniture()
    ):
        return []
    nodes = list(root.outside_furniture())
    ancestor = regions[0]
    for node in reversed(nodes[: nodes.index(ancestor)]):
        if ancestor in node.children:
            ancestor = node
        elif node.tag == "h1" and _count_prose_chars(terms[node], 0):
            return [node]
    return []


def _count_prose_chars(term: Term, static_weight: float) -> float:
    """Count a term's non-link characters across pages, excluding nested containers and boilerplate."""
    uncached_terms = [term] if term.prose is None else []
    for parent in uncached_terms:
        uncached_terms.extend(
            part
            for part in parent.parts
            if part.prose is None and _propagates_prose(part)
        )
    for parent in reversed(uncached_terms):
        variable_chars = static_chars = 0
        for part in parent.parts:
            if _propagates_prose(part):
                variable_chars = variable_chars + part.prose[0]
                static_chars = static_chars + part.prose[1]
            elif part.literal is not None and part.pages > 1:
                static_chars += part.chars - part.link_chars
            else:
                variable_chars += part.chars - part.link_chars
        parent.prose = variable_chars, static_chars
    return term.prose[0] + static_weight * term.prose[1]


def _propagates_prose(term: Term) -> bool:
    return bool(term.parts) and term.label.partition(".")[0] not in _CONTAINER_TAGS


def _is_content(term: Term, parent_tag: str, template_threshold: float) -> bool:
    if parent_tag == "h1":
        return True
    is_template = term.literal is not None and term.pages >= template_threshold
    is_menu = (
        term.link_chars > _MAX_LINK_SHARE * term.chars and parent_tag not in HEADINGS
    )
    return not (is_template or is_menu)


def _find_main_section(
    container: Term, regions: list[Node], terms: dict[Node, Term]
) -> Term:
    """Return the innermost recurring ``section`` with more prose than its siblings, falling back to ``container``."""

    def chars_per_page(node: Node) -> float:
        return (_count_prose_chars(terms[node], 0) + terms[node].chars) / terms[
            node
        ].pages

    for node in (node for region in regions for node in region.outside_furniture()):
        if terms[node] is container and node.children:
            best_child = max(node.children, key=chars_per_page)
            if (
                best_child.tag != "section"
                or terms[best_child].pages < _MIN_TEMPLATE_PAGES
                or not chars_per_page(best_child)
            ):
                break
            container = terms[best_child]
    return container


def _merge_lanes(wrappers: DataFrame) -> DataFrame:
    """Merge wrappers by host and bucket (``lane``). Rows are streamed, so a task merges one wrapper at a time."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, "wrapper", _SLICE_BYTES)
            for row in batch.to_pylist()
        )
        merged_rows = (
            {
                "host": host,
                "lane": bucket,
                "wrapper": dumps(
                    reduce(generalize, (loads(row["wrapper"]) for row in group))
                ),
            }
            for (host, bucket), group in groupby(rows, itemgetter("host", "lane"))
        )
        schema = pa.schema(
            {"host": pa.string(), "lane": pa.int32(), "wrapper": pa.string()}
        )
        for chunk in batched(merged_rows, FAN_IN):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    sorted_df = wrappers.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", F.xxhash64("wrapper")
    )
    return sorted_df.mapInArrow(merge_partition, wrappers.schema)


def _host() -> Column:
    host = F.regexp_extract(
        F.col("url").cast("string"),
        r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def _html() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias(
        "html"
    )
