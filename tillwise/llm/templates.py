"""Main-text extraction from web pages by inferring the template shared by each host's pages.

Tokens generated by the same part of a template occur equally often on every page, so they share an occurrence vector
and form an equivalence class. A class is valid if its tokens have a consistent order and each occurrence lies entirely
within a gap of the other classes. Valid classes nest to form the template, and everything else is data in its slots.
The article slot is the one with the most prose on a majority of pages.

Vectors are compared using sums of page hashes, which aggregate map-side, so no task ever holds all pages of a host.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.llm.documents import look_up, row_no
from tillwise.llm.page_tokens import (
    HEADER_KINDS,
    HEADING_TAGS,
    TextBlock,
    Element,
    TokenizedPage,
)
from tillwise.llm.tasks import Batches, rows_to_batch, slice_batches, map_batches
from tillwise.sources.tables import staged

HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
MAX_BROADCAST_BYTES = 32 << 20
LANDMARK_BONUS = 4
# Tags whose text legitimately repeats across similar articles, e.g. "Method" and "1 pinch of salt" in recipes.
STRUCTURAL_TAGS = HEADING_TAGS | frozenset("li dt dd th td caption".split())

_CODES_TYPE = pa.list_(pa.int64())
_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "story": pa.int64(),
        "codes": _CODES_TYPE,
        "counts": pa.list_(pa.struct({"code": pa.int64(), "n": pa.int64()})),
        "prose": pa.list_(
            pa.struct({"code": pa.int64(), "slot": pa.int64(), "weight": pa.float64()})
        ),
    }
)
_FIT_SCHEMA = pa.schema(
    {"host": pa.string(), "fits": pa.bool_()}
    | dict.fromkeys(("class_id", "parent_id", "gap", "slot", "n_pages"), pa.int64())
)
_TEXT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "by_template": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TemplateInferenceConfig:
    """Thresholds for including an equivalence class in a template.

    A class must occur on at least ``min_pages`` pages and a ``min_support`` fraction of its host's pages, and must fit
    a ``min_fit`` fraction of the pages it occurs on. ``min_support`` also limits the template size to
    ``1 / min_support`` times the token count of the host's average page.
    """

    min_pages: int = 4
    min_support: float = 0.1
    min_fit: float = 0.9


DEFAULT_INFERENCE_CONFIG = TemplateInferenceConfig()


class _Template(NamedTuple):
    """A parsed template: ordered tokens by class id (the class's first token), class id by token, and article slots."""

    classes: dict[int, list[int]]
    class_of: dict[int, int]
    article_slots: frozenset[int]


def infer_templates(
    pages: DataFrame, config: TemplateInferenceConfig = DEFAULT_INFERENCE_CONFIG
) -> DataFrame:
    """Return one row per ``host`` and valid equivalence class. ``pages`` must have ``url`` and ``html`` columns.

    Each row has the class's ordered ``tokens``, its ``n_pages``, and its position in the template: after ``gap`` tokens
    of class ``parent_id`` (both null at the root). ``article_slots`` lists its elements that contain the article.
    """
    outlines = map_batches(
        _key_by_host(pages).filter("host != ''"), _build_page_outlines, _OUTLINE_SCHEMA
    )
    outlines = staged(outlines.withColumn("row_no", row_no()), "outlines")
    classes = staged(_find_equivalence_classes(outlines, config), "classes")
    candidates = classes.withColumn("article_slots", F.array().cast("array<long>"))
    fits = map_batches(
        _join_templates(outlines.drop("story", "counts"), candidates).dropna(),
        _fit_classes,
        _FIT_SCHEMA,
    )
    fits = staged(
        fits.groupBy(*_FIT_SCHEMA.names[:-1])
        .agg(F.sum("n_pages").alias("n"))
        .filter("fits"),
        "fits",
    )

    class_keys = ["host", "class_id"]
    nesting = (
        fits.groupBy(*class_keys, "parent_id", "gap")
        .agg(F.sum("n").alias("n"))
        .groupBy(*class_keys)
        .agg(
            F.sum("n").alias("n_fitting"),
            F.max(F.struct("n", "parent_id", "gap")).alias("usual"),
        )
    )
    slot_votes = (
        fits.dropna(subset="slot")
        .groupBy(*class_keys, "slot")
        .agg(F.sum("n").alias("n"))
        .groupBy(*class_keys)
        .agg(F.sort_array(F.collect_list(F.struct("slot", "n"))).alias("votes"))
    )
    majority_slots = F.filter("votes", lambda vote: 2 * vote["n"] > F.col("n_pages"))[
        "slot"
    ]
    templates = (
        classes.join(nesting, class_keys)
        .filter(F.col("n_fitting") >= config.min_fit * F.col("n_pages"))
        .join(slot_votes, class_keys, "left")
        .withColumn("article_slots", F.coalesce(majority_slots, F.array()))
        .select(
            *class_keys,
            "usual.parent_id",
            "usual.gap",
            "tokens",
            "n_pages",
            "article_slots",
        )
    )
    return staged(templates, "templates")


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with ``by_template`` set if a template located it.

    The text comes from the article slot and its siblings in the main element, starting at the headline. Template
    paragraphs and elements marked up as menus, forms, adverts, comments and similar boilerplate are removed. A name
    that merely contains such a keyword counts as boilerplate unless the template shows that it does not recur. The
    article's header, links and recurring headings, list items and table cells are kept. Character references are
    decoded, whitespace within a block is collapsed to one space, and blocks are joined with two newlines.

    If the host is unknown or has no template, or the page lacks the article slot, the same rules apply to the element
    with the most prose; ties go to the first. Null or empty HTML yields empty text, and malformed, very long or deeply
    nested HTML is parsed in full. Duplicate rows and rows with null ids are preserved.
    """
    id_cols = F.col("page_id").cast("long"), F.make_valid_utf8(
        F.col("url").cast("string")
    ).alias("url")
    keyed_pages = (
        _key_by_host(pages, *id_cols)
        .withColumn("row_no", F.xxhash64("page_id", "page"))
        .drop("page")
    )
    return map_batches(
        _join_templates(keyed_pages, templates), _extract_text_batches, _TEXT_SCHEMA
    )


def _key_by_host(pages: DataFrame, *extra_cols: Column) -> DataFrame:
    url, html = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in ("url", "html")
    )
    host = F.lower(F.regexp_extract(url, HOST_PATTERN, 1))
    return pages.select(
        *extra_cols,
        host.alias("host"),
        F.xxhash64(url, html).alias("page"),
        html.alias("html"),
    )


def _join_templates(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Join each page to its host's classes as JSON. Broadcast them if they are small; otherwise salt skewed hosts."""
    template_json = F.to_json(
        F.sort_array(F.collect_list(F.struct("tokens", "article_slots")))
    )
    templates = staged(
        classes.groupBy("host").agg(template_json.alias("template")), "host-templates"
    )
    if (
        templates.agg(
            zero_if_null(F.sum(F.octet_length(F.concat("host", "template"))))
        ).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return pages.join(F.broadcast(templates), "host", "left")
    return look_up(pages, templates, "host", spread_by="row_no")


def _build_page_outlines(batches: Batches) -> Batches:
    """Extract the page features needed for inference, dropping the text. ``story`` is a hash of the page's prose."""
    for batch in slice_batches(batches, "html"):
        outlines = []
        for row in batch.to_pylist():
            page = TokenizedPage(row["html"])
            prose = _weight_prose_blocks(
                [block for block in page.blocks if _is_content_block(block)]
            )
            prose_hash = sum(code for code, _, _ in prose) % 2**63
            outlines.append(
                (
                    row["host"],
                    row["page"],
                    prose_hash,
                    page.codes,
                    list(Counter(page.codes).items()),
                    prose,
                )
            )
        yield rows_to_batch(outlines, _OUTLINE_SCHEMA)


def _find_equivalence_classes(
    outlines: DataFrame, config: TemplateInferenceConfig
) -> DataFrame:
    """Group each host's frequent tokens by occurrence vector, ordered by their mean first position.

    A class must include a tag token and occur on pages with different prose. Otherwise it is just the text of an
    article that was published several times.
    """
    page_hashes = [
        F.shiftright(F.hash("page", F.lit(seed)), 8).cast("long") for seed in range(3)
    ]
    token_stats = (
        outlines.select(
            "host",
            "story",
            F.array(*page_hashes).alias("hashes"),
            F.posexplode("counts"),
        )
        .groupBy("host", "col.code")
        .agg(
            F.count("*").alias("n_pages"),
            F.array(
                *(
                    F.sum(F.col("hashes")[i] * F.col("col.n"))
                    for i in range(len(page_hashes))
                )
            ).alias("vector"),
            F.sum("pos").alias("position"),
            (F.min("story") != F.max("story")).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("n_pages") >= config.min_pages))
    )
    host_counts = outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        look_up(staged(token_stats, "tokens"), host_counts, "host", spread_by="code")
        .filter(F.col("n_pages") >= config.min_support * F.col("host_pages"))
        .groupBy("host", "n_pages", "vector")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "code")))["code"].alias(
                "tokens"
            )
        )
        .filter(F.exists("tokens", lambda code: code % 2 == 0))
        .select("host", F.col("tokens")[0].alias("class_id"), "tokens", "n_pages")
    )


def _fit_classes(batches: Batches) -> Batches:
    """Count pages per class by whether it fits, where it nests, and which of its slots has the most prose."""
    for batch in slice_batches(batches, "template"):
        page_counts = Counter()
        for row in batch.to_pylist():
            template = _parse_template(row["template"])
            nesting = _resolve_nesting(row["codes"], template)
            fixed_tokens = _fixed_tokens(nesting, template)
            slot = _highest_weight_slot(
                [
                    tuple(block.values())
                    for block in row["prose"]
                    if block["code"] not in fixed_tokens
                ]
            )
            for class_id, position in nesting.items():
                class_slot = slot if template.class_of.get(slot) == class_id else None
                page_counts[
                    row["host"],
                    position is not None,
                    class_id,
                    *(position or (None, None)),
                    class_slot,
                ] += 1
        yield rows_to_batch(
            [(*key, n_pages) for key, n_pages in page_counts.items()], _FIT_SCHEMA
        )


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        output_rows = []
        for row in batch.to_pylist():
            page = TokenizedPage(row["html"])
            template = _parse_template(row["template"] or "[]")
            fixed_tokens = _fixed_tokens(
                _resolve_nesting(page.codes, template), template
            )
            slots = template.article_slots & fixed_tokens
            article = _extract_article_blocks(page, template, fixed_tokens, slots)
            output_rows.append(
                (
                    row["page_id"],
                    row["url"],
                    "\n\n".join(block.text for block in article),
                    bool(slots),
                )
            )
        yield rows_to_batch(output_rows, _TEXT_SCHEMA)


@lru_cache(maxsize=1024)
def _parse_template(template: str) -> _Template:
    entries = json.loads(template)
    classes = {entry["tokens"][0]: entry["tokens"] for entry in entries}
    class_by_token = {
        code: class_id for class_id, tokens in classes.items() for code in tokens
    }
    return _Template(
        classes,
        class_by_token,
        frozenset(slot for entry in entries for slot in entry["article_slots"]),
    )


def _resolve_nesting(
    codes: Sequence[int], template: _Template
) -> dict[int, tuple | None]:
    """Map each class on a page to the parent and gap it starts in, or None if it is out of order or crosses gaps."""
    matched_tokens = [
        (template.class_of[code], code) for code in codes if code in template.class_of
    ]
    tokens_by_class = defaultdict(list)
    for class_id, code in matched_tokens:
        tokens_by_class[class_id].append(code)
    nesting = {
        class_id: None
        for class_id, tokens in tokens_by_class.items()
        if tokens
        != template.classes[class_id] * (len(tokens) // len(template.classes[class_id]))
    }

    # Stack of open class occurrences, outermost first, with the number of tokens matched so far.
    open_classes: dict[int, int] = {}
    for class_id, _ in matched_tokens:
        if (
            nesting.setdefault(
                class_id, next(reversed(open_classes.items()), (None, None))
            )
            is None
        ):
            continue
        open_classes[class_id] = open_classes.get(class_id, 0) + 1
        while next(reversed(open_classes)) != class_id:
            nesting[open_classes.popitem()[0]] = None
        if open_classes[class_id] == len(template.classes[class_id]):
            open_classes.popitem()
    return nesting


def _fixed_tokens(nesting: dict[int, tuple | None], template: _Template) -> set[int]:
    return {
        code
        for class_id, position in nesting.items()
        if position
        for code in template.classes[class_id]
    }


def _is_content_block(block: TextBlock) -> bool:
    """Return whether markup alone suggests content. Links must be paragraphs or headings, as others may be menus."""
    return (
        not block.element.is_furniture
        and (block.element.tag in HEADING_TAGS or not block.element.is_banner)
        and (
            block.element.tag in HEADING_TAGS
            or block.element.tag == "p"
            or not block.is_link
        )
    )


def _is_boilerplate(element: Element, use_hints: bool) -> bool:
    """Return whether an element is boilerplate even inside the article. Headers count only at the page's top level."""
    kinds = element.kinds if use_hints else element.kinds - element.hints
    return (
        bool(kinds - HEADER_KINDS if element.parent.parent else kinds)
        or element.tag == element.parent.landmark
    )


def _select_subtrees(
    elements: Sequence[Element], is_root: Callable[[Element], bool]
) -> set[Element]:
    """Return the roots and their descendants reachable within ``elements``, which must be in document order."""
    selected = set()
    for element in elements:
        if element.parent in selected or is_root(element):
            selected.add(element)
    return selected


def _weight_prose_blocks(blocks: Sequence[TextBlock]) -> list[tuple[int, int, float]]:
    """Return each non-link block's code, slot and weight. Repeated slots, such as comments and teasers, weigh less."""
    containers = [block.element.container for block in blocks]
    n_instances = Counter(container.role for container in set(containers))
    h1_containers = {
        container
        for block, container in zip(blocks, containers, strict=True)
        if block.element.tag == "h1"
    }
    prose = []
    for block, container in zip(blocks, containers, strict=True):
        bonus = LANDMARK_BONUS ** (
            (container.tag == "article") + (container in h1_containers)
        )
        if not block.is_link:
            prose.append(
                (
                    block.code,
                    container.role,
                    bonus * len(block.text) / math.sqrt(n_instances[container.role]),
                )
            )
    return prose


def _highest_weight_slot(prose: Sequence[tuple[int, int, float]]) -> int | None:
    totals = defaultdict(float)
    for _, slot, weight in prose:
        totals[slot] += weight
    return max(totals, key=totals.get, default=None)


def _extract_article_blocks(
    page: TokenizedPage,
    template: _Template,
    fixed_tokens: Collection[int],
    inferred_slots: Collection[int],
) -> list[TextBlock]:
    """Return the main-text blocks, using ``inferred_slots`` or falling back to the highest-weight slot."""
    content_blocks = [
        block
        for block in page.blocks
        if block.code not in fixed_tokens and _is_content_block(block)
    ]
    slots = inferred_slots or {
        _highest_weight_slot(_weight_prose_blocks(content_blocks))
    }
    content_containers = {block.element.container for block in content_blocks}
    # A slot in the main element may be one of several sections, such as an introduction and a body.
    parents = {
        element.parent
        for element in page.elements
        if element.role in slots and element.landmark == "main"
    }
    sections = {
        element
        for element in content_containers
        if element.landmark == "main" and element.parent in parents
    }
    article_elements = _select_subtrees(
        page.elements, lambda element: element.role in slots or element in sections
    )
    boilerplate_candidates = [
        element for element in page.elements if element.is_furniture
    ]
    boilerplate = _select_subtrees(
        boilerplate_candidates,
        lambda element: _is_boilerplate(
            element, not inferred_slots or element.label in template.class_of
        ),
    )

    def is_article_block(block: TextBlock) -> bool:
        element = block.element
        container = block.element.container
        if block.code in fixed_tokens and not (
            element.tag in STRUCTURAL_TAGS and container in content_containers
        ):
            return False
        if element in article_elements:
            return _is_content_block(block) or element not in boilerplate
        return _is_content_block(block) and (
            page.body.role in slots
            or (container in parents and bool(container.landmark))
        )

    article = list(filter(is_article_block, page.blocks))
    if not article or any(block.element.tag == "h1" for block in article):
        return article
    return _extract_lead_blocks(page, article[0], fixed_tokens, slots) + article


def _extract_lead_blocks(
    page: TokenizedPage,
    first_block: TextBlock,
    fixed_tokens: Collection[int],
    slots: Collection[int | None],
) -> list[TextBlock]:
    """Return the last headline before the article, plus the content in between if the slot's parent contains it."""
    preceding = takewhile(lambda block: block is not first_block, page.blocks)
    preceding = [
        block
        for block in preceding
        if block.code not in fixed_tokens and _is_content_block(block)
    ]
    lead = preceding[
        max(
            (i for i, block in enumerate(preceding) if block.element.tag == "h1"),
            default=len(preceding),
        ) :
    ]
    parents = {element.parent for element in page.elements if element.role in slots}
    return (
        lead
        if lead
        and lead[0].element in _select_subtrees(page.elements, parents.__contains__)
        else lead[:1]
    )
