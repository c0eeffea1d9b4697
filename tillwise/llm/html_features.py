"""Feature extraction for HTML blocks: ancestors, text, and position relative to the previous block."""

import re
from collections import Counter
from typing import NamedTuple

from tillwise.llm.html_blocks import Block, Element, Page

# Tags, and keywords in class names, IDs and roles, that commonly identify page sections.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popular popup promo
    recommended related replies reply respond search share sharing side sidebar signup skip social sponsor
    sponsored subscribe tags toolbar topbar trending widget""".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
MAIN_NAMES = frozenset("content main".split())
# Phrases typical of the short boilerplate around an article.
BOILERPLATE_PHRASES = re.compile(
    r"\b(?:advert|comments?\b|cookie|log in|newsletter|posted by|privacy|read more|related|reply|says:"
    r"|share\b|sign (?:in|up)|sponsored|subscribe|wrote:)"
)
COPYRIGHT_NOTICE = re.compile(r"©|^copyright|all rights reserved")
# Transition types between consecutive blocks: same parent element, one level further apart, or more distant.
SIBLING, COUSIN, APART = STEPS = range(3)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LANDMARK_TAGS = BOILERPLATE_TAGS | {"article", "main"}
_ANCESTOR_FEATURE_TAGS = _LANDMARK_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "li",
    "section",
    "table",
}
# Length thresholds in characters.
_MIN_SENTENCE_CHARS = 50
_SHORT_TEXT_CHARS = 200


class BlockSequence(NamedTuple):
    """CRF input for one page: the features and transition type of each block."""

    features: list[list[str]]
    steps: list[int]


class _Ancestry(NamedTuple):
    """An element's inherited context. ``zone`` is ``furniture`` (boilerplate), ``article``, ``main`` or ``none``."""

    tag: str
    zone: str = "none"
    features: tuple[str, ...] = ()


def describe(page: Page, use_marks: bool = True) -> BlockSequence:
    """Extract the page's block features. If ``use_marks`` is false, ignore landmark tags and class names."""
    ancestry = _compute_ancestries(page, use_marks)
    zones = {ancestry[block.element].zone for block in page.blocks}
    best_zone = next((zone for zone in ("article", "main") if zone in zones), "none")
    candidates = [
        block for block in page.blocks if ancestry[block.element].zone != "furniture"
    ]
    non_link_chars = _count_non_link_chars(page, candidates)
    content_root = _find_content_root(candidates)
    paths = _compute_relative_paths(page, content_root)
    headline = _find_headline(candidates, paths)
    headline_state = "before" if headline else "without"

    features = []
    for block in page.blocks:
        element = block.element
        context = ancestry[block.element]
        parent = element.parent or element
        headline_state = (
            "at"
            if block is headline
            else "after" if headline_state == "at" else headline_state
        )
        zone_feature, path = f"zone={context.zone}/{best_zone}", paths[element]
        link_density_bin = -(-3 * block.link_chars // len(block.text))
        text_features = _extract_text_features(block.text)
        features.append(
            [
                f"zone={context.zone}",
                zone_feature,
                f"{zone_feature} away={path.startswith('..')} alone={len(page.blocks) == 1}",
                *context.features,
                f"tag={context.tag}",
                f"parent={ancestry[parent].tag}",
                f"parent_share={4 * non_link_chars[parent] // max(non_link_chars[page.elements[0]], 1)}",
                f"place={path}",
                f"place={path} tag={context.tag}",
                f"place={path} headline={headline_state}",
                f"links={link_density_bin}",
                f"links={link_density_bin} {zone_feature}",
                *text_features,
                *[f"{feature} {zone_feature}" for feature in text_features],
            ]
        )
    elements = [block.element for block in page.blocks]
    return BlockSequence(
        features, list(map(_classify_transition, elements[:1] + elements, elements))
    )


def find_marked_main_blocks(page: Page) -> list[Block]:
    """Return the blocks marked up as an article, falling back to those marked up as main content."""
    ancestry = _compute_ancestries(page, use_marks=True)
    article_blocks = [
        block for block in page.blocks if ancestry[block.element].zone == "article"
    ]
    return article_blocks or [
        block for block in page.blocks if ancestry[block.element].zone == "main"
    ]


def _extract_text_features(text: str) -> list[str]:
    short_text = text.lower() if len(text) < _SHORT_TEXT_CHARS else ""
    return [
        f"words={min((text.count(' ') + 1).bit_length(), 7)}",
        f"ends_sentence={text[-1] in '.!?。'}",
        f"phrase={bool(BOILERPLATE_PHRASES.search(short_text))}",
        f"rights={bool(COPYRIGHT_NOTICE.search(short_text))}",
    ]


def _compute_ancestries(page: Page, use_marks: bool) -> dict[Element, _Ancestry]:
    roles = _classify_elements(page) if use_marks else {}
    ancestry = {page.elements[0]: _Ancestry("root")}
    for element in page.elements[1:]:
        parent_context = ancestry[element.parent]
        role = roles.get(element)
        tag = "div" if element.tag in _LANDMARK_TAGS and role is None else element.tag
        zone = parent_context.zone
        if role == "header":
            zone, tag = ("furniture", tag) if zone == "none" else (zone, "div")
        elif role and zone != "furniture" and (role, zone) != ("main", "article"):
            zone = role
        features = parent_context.features
        if tag in _ANCESTOR_FEATURE_TAGS and f"in={tag}" not in features:
            features += (f"in={tag}",)
        ancestry[element] = _Ancestry(tag, zone, features)
    return ancestry


def _classify_elements(page: Page) -> dict[Element, str]:
    """Classify elements by their markup as ``furniture`` (boilerplate), ``header``, ``article`` or ``main``.

    Wrappers such as ``<div class="with-sidebar">`` or a form around the whole page are not boilerplate. An
    element counts as a wrapper if it contains most of the text plus a headline or the first content element.
    """
    roles = {
        element: role
        for element in page.elements
        if (role := _classify_element(element))
    }
    first_content = next(
        (element for element, role in roles.items() if role in ("article", "main")),
        None,
    )
    containers = {
        element
        for element in page.elements
        if element.tag == "h1" or element is first_content
    }
    non_link_chars = _count_non_link_chars(page, page.blocks)
    for element in reversed(page.elements):
        if element in containers:
            containers.add(element.parent)
            may_be_wrapper = roles.get(
                element
            ) == "furniture" and element.tag not in BOILERPLATE_TAGS - {"form"}
            if (
                may_be_wrapper
                and 2 * non_link_chars[element] > non_link_chars[page.elements[0]]
            ):
                del roles[element]
    return roles


def _classify_element(element: Element) -> str | None:
    if element.tag in ("html", "body") or not (
        element.names or element.tag in _LANDMARK_TAGS
    ):
        return None
    words = {element.tag, *map(str.lower, _NAME_WORD.findall(element.names))}
    if (
        boilerplate_words := words & BOILERPLATE_NAMES
        or {element.tag} & BOILERPLATE_TAGS
    ):
        return "header" if boilerplate_words == {"header"} else "furniture"
    return (
        "article" if words & ARTICLE_NAMES else "main" if words & MAIN_NAMES else None
    )


def _count_non_link_chars(page: Page, blocks: list[Block]) -> Counter[Element]:
    """Count the non-link characters from ``blocks`` in each element's subtree."""
    counts: Counter[Element] = Counter()
    for block in blocks:
        counts[block.element] += len(block.text) - block.link_chars
    for element in reversed(page.elements[1:]):
        counts[element.parent] += counts[element]
    return counts


def _find_content_root(blocks: list[Block]) -> Element | None:
    """Return the element whose children contain the most non-link text, with grandchildren at half weight.

    An element containing the first sentence after an ``h1`` gets a score boost. Otherwise a long comment
    thread would outscore a short article.
    """
    scores: Counter[Element] = Counter()
    boosted, follows_heading = set(), False
    for block in blocks:
        parent = block.element.parent or block.element
        non_link_chars = len(block.text) - block.link_chars
        scores[parent] += 2 * non_link_chars
        if parent.parent:
            scores[parent.parent] += non_link_chars
        if block.element.tag == "h1":
            follows_heading = True
        elif follows_heading and non_link_chars >= _MIN_SENTENCE_CHARS:
            boosted.add(parent)
            follows_heading = False
    return max(
        scores,
        key=lambda element: scores[element] * (3 if element in boosted else 1),
        default=None,
    )


def _compute_relative_paths(
    page: Page, content_root: Element | None
) -> dict[Element, str]:
    """Return each element's path relative to ``content_root``, capped at two levels up and three down."""
    offsets, ancestor, levels_up = {page.elements[0]: (2, 0)}, content_root, 0
    while ancestor:
        offsets[ancestor] = (min(levels_up, 2), 0)
        ancestor, levels_up = ancestor.parent, levels_up + 1
    for element in page.elements:
        if element not in offsets:
            levels_up, levels_down = offsets[element.parent]
            offsets[element] = (levels_up, min(levels_down + 1, 3))
    return {
        element: "../" * levels_up + "*/" * levels_down
        for element, (levels_up, levels_down) in offsets.items()
    }


def _find_headline(blocks: list[Block], paths: dict[Element, str]) -> Block | None:
    """Return the ``h1`` block closest to the content root."""
    headings = (block for block in blocks if block.element.tag == "h1")
    return min(headings, key=lambda block: len(paths[block.element]), default=None)


def _classify_transition(before: Element, after: Element) -> int:
    before_lineage = {before, before.parent}
    after_lineage = {after, after.parent}
    if before_lineage & after_lineage:
        return SIBLING
    before_extended = before_lineage | {before.parent and before.parent.parent}
    after_extended = after_lineage | {after.parent and after.parent.parent}
    return (
        COUSIN
        if before_extended & after_lineage or before_lineage & after_extended
        else APART
    )
