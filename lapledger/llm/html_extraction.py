"""Extract each web page's article text from the main content slot of its host's template."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import decoded
from lapledger.llm.corpus import pack_columns, text_or_empty, unpack_columns
from lapledger.llm.html_templates import RECORDS, SLOT, infer_templates, extract_host
from lapledger.llm.outline import CONTAINERS, HEADINGS, Block, Element, Outline
from lapledger.operators.joins import MAX_BROADCAST_KEYS, lookup, salted_lookup

# An element is the article root if its direct paragraphs reach this fraction of its top child container's prose.
MIN_FLOW_SHARE = 0.25
# Score multiplier for the container with the title, so it can outrank longer ones such as comment sections.
TITLE_BONUS = 4
# A container or list is treated as a menu above this ratio of link to non-link characters.
MENU_LINK_RATIO = 4

_MAX_KNOWN_HOSTS = 1_000


class _TemplateNode(NamedTuple):
    role: str
    prose: float
    link_chars: float
    class_id: int | None


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column to rows of ``url`` and ``html``, with one article block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. If ``templates`` is
    omitted, it is inferred from ``pages``. Pages or elements without a template fall back to page-level
    text statistics instead of the host's. Null or empty HTML gives an empty string.
    Small template tables are broadcast; otherwise pages are shuffled by host and hot hosts are salted.
    """
    templates = infer_templates(pages) if templates is None else templates

    @F.arrow_udf("string")
    def extract_texts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for hosts, htmls, host_templates in batches:
            cache, texts = {}, []
            for i, (host, html) in enumerate(zip(hosts.to_pylist(), decoded(htmls))):
                if host not in cache:
                    cache = cache if len(cache) < _MAX_KNOWN_HOSTS else {}
                    cache[host] = {
                        node.pop("token"): _TemplateNode(**node)
                        for node in host_templates[i].as_py() or ()
                    }
                texts.append(
                    "\n".join(
                        block.text
                        for block in _extract_article_blocks(
                            Outline(html, host), cache[host]
                        )
                    )
                )
            yield pa.array(texts, pa.string())

    joined = _with_templates(pages, templates)
    return unpack_columns(
        joined,
        text=extract_texts(
            "host", text_or_empty("row.html").cast("binary"), "template"
        ),
    )


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Pack the pages and join each to its ``template`` on ``host``. Skew detection reads only the URLs."""
    packed = pack_columns(
        pages, host=extract_host(F.col("url")), page=F.xxhash64("url", "html")
    )
    by_host = templates.groupBy("host").agg(
        F.collect_list(F.struct("token", *_TemplateNode._fields)).alias("template")
    )
    if templates.count() <= MAX_BROADCAST_KEYS:
        return lookup(packed, F.broadcast(by_host), ["host"])
    return salted_lookup(packed, by_host, ["host"], "left", "page")


def _extract_article_blocks(
    outline: Outline, template: Mapping[int, _TemplateNode]
) -> list[Block]:
    """Return the non-boilerplate blocks in the main content element, along with the preceding title."""
    blocks = [
        block
        for block in outline.blocks
        if not block.element.is_furniture and block.token not in template
    ]
    prose_chars = outline.subtree_sums(
        (block.element, len(block.text) - block.link_chars) for block in blocks
    )
    link_chars = outline.subtree_sums(
        (block.element, block.link_chars) for block in blocks
    )
    nodes = {
        el: template.get(el.token)
        or _TemplateNode(SLOT, prose_chars[el], link_chars[el], None)
        for el in outline.elements
    }

    main = _find_main_content_element(outline, blocks, nodes)
    content_elements = {main}
    for element in outline.elements:
        node = nodes[element]
        is_menu = (
            element.tag in CONTAINERS or "." in element.label
        ) and node.link_chars > MENU_LINK_RATIO * node.prose
        if element.parent in content_elements and (
            element.tag in HEADINGS or not (is_menu or node.role == RECORDS)
        ):
            content_elements.add(element)

    body_start = next(
        (i for i, block in enumerate(blocks) if block.element in content_elements),
        len(blocks),
    )
    headings = (
        block
        for block in blocks[:body_start]
        if block.element.tag in HEADINGS and block.link_chars < len(block.text)
    )
    titles = [
        block
        for block in headings
        if block.element.tag == "h1" or block.element.parent is main.parent
    ]
    body = [block for block in blocks[body_start:] if block.element in content_elements]
    return body if any(block.element.tag == "h1" for block in body) else titles + body


def _find_main_content_element(
    outline: Outline, blocks: list[Block], nodes: Mapping[Element, _TemplateNode]
) -> Element:
    """Descend into the container with the most prose until the text is split across paragraphs or similar siblings."""
    block_counts = outline.subtree_sums((block.element, 1) for block in blocks)
    title_counts = outline.subtree_sums(
        (block.element, 1)
        for block in blocks
        if block.element.tag == "h1" and not block.link_chars
    )

    def is_repeated(element: Element) -> bool:
        """Return whether the element is one of several similar siblings.

        Unnamed siblings count as distinct layout regions if all pages have them and they are not just paragraphs.
        """
        if not element.label.endswith("]") or element.parent is outline.elements[0]:
            return element.count > 1
        siblings = [
            el
            for el in element.parent.children.values()
            if el.tag == element.tag and el.label.endswith("]")
        ]
        are_paragraphs = element.tag == "div" and all(
            block_counts[el] == 1 and not el.children for el in siblings
        )
        return are_paragraphs or len({nodes[el].class_id for el in siblings}) > 1

    current = outline.elements[0]
    while current.tag != "article" and (
        containers := [el for el in current.children.values() if el.tag in CONTAINERS]
    ):
        best_child = max(
            containers,
            key=lambda el: nodes[el].prose * (TITLE_BONUS if title_counts[el] else 1),
        )
        structural_children = (
            el
            for el in current.children.values()
            if el.tag in CONTAINERS or el.tag in HEADINGS
        )
        child_prose = nodes[best_child].prose
        direct_prose = nodes[current].prose - sum(
            nodes[el].prose for el in structural_children
        )
        if (
            child_prose <= 0
            or direct_prose >= MIN_FLOW_SHARE * child_prose
            or is_repeated(best_child)
        ):
            break
        current = best_child
    return current
