"""Main text extraction from web pages using per-host wrapper induction.

A wrapper is inferred from all pages of a host. It records which text is constant template
content, which has high link density, and where page-specific text is concentrated. That region
is treated as the article. Tag and class names resolve cases that structure alone cannot, such as
an advert whose text also varies between pages.

Each task aggregates its pages into partial wrappers per host, which are merged in two stages.
Inference therefore needs no shuffle of pages by host, and no task sees all pages of a large host.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    nullif,
    regexp_extract,
    spark_partition_id,
)

from tallyhouse.llm.frames import (
    nest_row,
    checkpoint_and_cleanup,
    ensure_parallelism,
    unnest_row,
)
from tallyhouse.llm.hashing import iter_chunk_slices
from tallyhouse.llm.markup import PARAGRAPH_TAGS, TextBlock, parse_html
from tallyhouse.llm.wrappers import (
    GROUP,
    TEXT,
    Pattern,
    align,
    limit_wrapper_size,
    dump,
    generalise,
    load,
    build_page_wrapper,
    regroup,
)
from tallyhouse.operators.joins import lookup_join

MAX_HOSTS_IN_MEMORY = 512
MERGE_SALT_BUCKETS = 64
# Text is treated as template content once it is identical on this many pages.
MIN_TEMPLATE_PAGES = 3
# The minimum share of its parent's prose an element needs to be selected as the article, and the
# weight applied to prose in repeated records such as comments or teasers.
MAIN_SHARE, RECORD_WEIGHT = 0.6, 0.2
MAX_LINK_DENSITY = 0.7

# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_NAMES = frozenset(
    "!hidden ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sharing"
    " sidebar social sponsor sponsored subscribe widget".split()
)
# Tags used for body text rather than page layout.
PROSE_TAGS = PARAGRAPH_TAGS | {
    TEXT,
    *"blockquote dd dl dt figcaption figure li ol pre ul".split(),
}
# List and table items, which are kept or dropped with the enclosing list or table.
ITEM_TAGS = frozenset("dd dt li tbody td th thead tr".split())


class _Match(NamedTuple):
    """A page node paired with its matching host wrapper node, or with itself if unmatched."""

    tag: str
    page: Pattern
    host: Pattern
    parts: list["_Match"]
    is_named_furniture: bool
    has_title: bool


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return the serialized ``wrapper``, its ``expression`` and ``pages`` count per ``host``."""

    def build_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_host: dict[str, Pattern] = {}

        def flush() -> pa.RecordBatch:
            columns = {
                "host": list(by_host),
                "wrapper": list(map(dump, by_host.values())),
            }
            by_host.clear()
            return pa.record_batch(
                columns, pa.schema({"host": pa.string(), "wrapper": pa.binary()})
            )

        for batch in batches:
            for host, html in zip(batch["host"].to_pylist(), batch["html"]):
                wrapper = build_page_wrapper(parse_html(html.as_py()))
                by_host[host] = limit_wrapper_size(
                    generalise(by_host[host], wrapper) if host in by_host else wrapper
                )
                if len(by_host) > MAX_HOSTS_IN_MEMORY:
                    yield flush()
        yield flush()

    def merge_wrappers(group: pa.Table) -> pa.Table:
        wrappers = map(load, sorted(group["wrapper"].to_pylist()))
        merged = reduce(
            lambda acc, wrapper: limit_wrapper_size(generalise(acc, wrapper)), wrappers
        )
        columns = {"wrapper": [dump(merged)], "expression": [merged.expression()]}
        return pa.table({"host": group["host"][:1], **columns, "pages": [merged.pages]})

    schema = "host string, wrapper binary, expression string, pages long"
    valid_df = ensure_parallelism(
        pages.select(_url_host().alias("host"), "html").dropna()
    )
    partial_df = valid_df.mapInArrow(
        build_partial_wrappers, "host string, wrapper binary"
    )
    salted_df = partial_df.withColumn("salt", spark_partition_id() % MERGE_SALT_BUCKETS)
    merged_df = (
        salted_df.groupBy("host", "salt")
        .applyInArrow(merge_wrappers, schema)
        .drop("expression")
    )
    return checkpoint_and_cleanup(
        merged_df.groupBy("host").applyInArrow(merge_wrappers, schema)
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add the article ``text``, one block per line, to rows with ``url`` and ``html``.

    Character references are decoded and whitespace within a block is collapsed. Wrappers are
    inferred from the pages unless precomputed ones are provided.

    Null or empty pages produce an empty string, and long pages are not truncated. Pages without
    a URL, and nodes missing from the host's wrapper, fall back to their own structure. Duplicate
    rows are preserved and get identical results. Empty input returns no rows.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers

    @arrow_udf("string")
    def extract(htmls: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        load_cached = lru_cache(MAX_HOSTS_IN_MEMORY)(load)
        texts = [
            extract_article_text(html or "", wrapper and load_cached(wrapper))
            for chunk in iter_chunk_slices(htmls)
            for html, wrapper in zip(
                htmls[chunk].to_pylist(), serialized_wrappers[chunk].to_pylist()
            )
        ]
        return pa.array(texts, pa.string())

    lookup_df = wrappers.select("host", "wrapper")
    joined_df = lookup_join(
        nest_row(ensure_parallelism(pages), host=_url_host()), lookup_df, "host"
    )
    return unnest_row(
        joined_df.withColumn("text", extract("row.html", "wrapper")), "text"
    )


def extract_article_text(html: str, wrapper: Pattern | None = None) -> str:
    """Extract the article text from a single page."""
    page = build_page_wrapper(parse_html(html), keep_blocks=True)
    match = _remove_boilerplate(
        _match_wrapper(page, wrapper), page.chars - page.link_chars
    )
    if wrapper and not _avg_prose_length(match):
        # A wrapper inferred from duplicate pages has no variable text, so ignore it.
        match = _remove_boilerplate(
            _match_wrapper(page, None), page.chars - page.link_chars
        )
    return "\n".join(
        block.text for block in sorted(_iter_content_blocks(_find_article(match)))
    )


def _url_host() -> Column:
    host_pattern = r"^\s*(?:[^:/?#]+://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
    return nullif(lower(regexp_extract("url", host_pattern, 1)), lit(""))


def _match_wrapper(page: Pattern, host: Pattern | None) -> _Match:
    host_parts = (host and host.parts) or []
    pairs = (
        align(regroup(page.parts, host_parts), host_parts)
        if host_parts
        else [(p, None) for p in page.parts]
    )
    parts = [
        _match_wrapper(page_part, host_part)
        for page_part, host_part in pairs
        if page_part
    ]
    tag, *names = [GROUP] if page.label.startswith(GROUP) else page.label.split(".")
    is_boilerplate = tag in BOILERPLATE_TAGS or (
        tag != "h1" and not BOILERPLATE_NAMES.isdisjoint(names)
    )
    has_title = tag in ("h1", "main") or any(part.has_title for part in parts)
    return _Match(tag, page, host or page, parts, is_boilerplate, has_title)


def _remove_boilerplate(
    match: _Match, page_prose_chars: int, in_article: bool = False
) -> _Match:
    """Drop nodes labelled as boilerplate unless they hold the title and most of the page's prose.

    The title of a header inside an article is kept.
    """
    in_article |= match.tag in ("article", "main")
    content_parts = []
    for part in match.parts:
        is_main_container = (
            part.has_title
            and 2 * (part.page.chars - part.page.link_chars) > page_prose_chars
        )
        if is_main_container or not part.is_named_furniture:
            content_parts.append(
                _remove_boilerplate(part, page_prose_chars, in_article)
            )
        elif in_article:
            content_parts += [child for child in part.parts if child.tag == "h1"]
    return match._replace(parts=content_parts)


def _is_prose(match: _Match) -> bool:
    return (
        match.tag in PROSE_TAGS
        or match.tag == GROUP
        and any(map(_is_prose, match.parts))
    )


def _avg_prose_length(match: _Match) -> float:
    """Return the node's mean text length over the host's pages, minus links and template text."""
    host = match.host
    if match.tag == TEXT:
        is_template = host.constant is not None and host.pages >= MIN_TEMPLATE_PAGES
        return 0 if is_template else (host.chars - host.link_chars) / host.pages
    is_record = host.repeated and not _is_prose(match) and not match.has_title
    return sum(map(_avg_prose_length, match.parts)) * (
        RECORD_WEIGHT if is_record else 1
    )


def _contains_article(match: _Match) -> bool:
    return match.tag in ("article", "main") or any(map(_contains_article, match.parts))


def _find_article(match: _Match) -> _Match:
    """Descend to the layout element containing the article, stopping if a title would be lost."""
    while match.tag != "article":
        scored_parts = [
            (score, part) for part in match.parts if (score := _avg_prose_length(part))
        ]
        layout_parts = [
            (score, part) for score, part in scored_parts if not _is_prose(part)
        ]
        article_parts = [
            (score, part) for score, part in layout_parts if _contains_article(part)
        ]
        if not layout_parts:
            break
        titled_parts = [
            (score, part) for score, part in article_parts if part.has_title
        ]
        score, best = max(
            titled_parts or article_parts or layout_parts, key=lambda pair: pair[0]
        )
        is_dominant = score >= MAIN_SHARE * sum(
            part_score for part_score, _ in scored_parts
        )
        loses_title = not best.has_title and any(
            part.has_title for _, part in scored_parts
        )
        if loses_title or not (is_dominant or article_parts and best.has_title):
            break
        match = best
    return match


def _is_embedded_boilerplate(part: _Match, parent: _Match) -> bool:
    """Return whether an article node is a link list or template content common to most articles."""
    is_plain = (
        part.tag in (TEXT, GROUP, *ITEM_TAGS) or part.page.label in PARAGRAPH_TAGS
    )
    if is_plain or part.has_title:
        return False
    is_common = 2 * part.host.pages >= parent.host.pages
    return (
        part.host.link_chars > MAX_LINK_DENSITY * part.host.chars
        or is_common
        and not _avg_prose_length(part)
    )


def _iter_content_blocks(match: _Match) -> Iterator[TextBlock]:
    yield from match.page.blocks
    for part in match.parts:
        if not _is_embedded_boilerplate(part, match):
            yield from _iter_content_blocks(part)
