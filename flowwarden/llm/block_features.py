"""Text and DOM features for classifying HTML blocks as article content or boilerplate."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

from flowwarden.llm.html_blocks import BLOCK_TAGS, HEADINGS, Block, Element

# Page sections, mapped to the tags and class, id and role keywords that commonly identify them.
_SECTION_KEYWORDS = {
    "content": "article content entry main post prose story",
    "header": "head header masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination toc",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adslot advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion replies reply respond responses",
    "extras": "byline meta share sharing social tags toolbar",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in _SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_ARTICLE_KEYWORDS = frozenset(["article", "entry", "post", "story"])
_BOILERPLATE_TAGS = ("aside", "footer", "header", "nav")
_NOTICE_PATTERN = re.compile(
    r"©|cookie|rights reserved|privacy|advertis|sponsored|subscribe|sign in"
)
# Headings that usually mark the end of an article.
_ARTICLE_END_PATTERN = re.compile(
    r"[\W\d]*+((reader )?comments?|responses|leave a (comment|reply)|more from .*"
    r"|related( articles| links| posts| stories)?)[\W\d]*+"
)

_LENGTH_BIN_EDGES = (12, 40, 100, 250)
_LINK_DENSITY_BIN_EDGES = (0, 0.3, 0.6)
# Tags that structure body text rather than page layout.
_TEXT_TAGS = frozenset(
    [*HEADINGS, *"p pre blockquote ul ol li dl dd dt figure figcaption".split()]
)

FEATURES = (
    "always",
    *(f"is_{tag}" for tag in BLOCK_TAGS),
    *(
        f"in_{tag}"
        for tag in "article main section table ul ol dl blockquote figure".split()
    ),
    *(f"marked_{section}" for section in _SECTION_KEYWORDS),
    *(f"length_{bin_index}" for bin_index in range(len(_LENGTH_BIN_EDGES) + 1)),
    *(f"links_{bin_index}" for bin_index in range(len(_LINK_DENSITY_BIN_EDGES) + 1)),
    *("furniture", "nested_article", "outside_landmark", "beside_previous"),
    *(
        "in_core",
        "in_story",
        "plain_story",
        "before_story",
        "after_story",
        "title",
        "before_title",
    ),
    *("sentence", "notice", "after_afterword"),
)
FEATURE_BITS = {feature: 1 << i for i, feature in enumerate(FEATURES)}
LANDMARK_MASK = FEATURE_BITS["in_article"] | FEATURE_BITS["in_main"]


def extract_block_features(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Return a feature bitmask for each block of a page."""
    inherited = _inherited_features(elements, blocks)
    containers = _find_containers(elements, blocks)
    main_container, article_root, title = _find_main_article(
        blocks, inherited, containers
    )
    region_bits: dict[Element | None, int] = {None: 0}
    for element in elements:
        element_bits = FEATURE_BITS["in_core"] * (
            element is main_container
        ) | FEATURE_BITS["in_story"] * (element is article_root)
        region_bits[element] = region_bits[element.parent] | element_bits
    landmark_bits = inherited[main_container] & LANDMARK_MASK

    features, prev_container = [], None
    position_bit = FEATURE_BITS["before_story"]
    marker_bits = FEATURE_BITS["before_title"] * (title is not None)
    for block in blocks:
        element = block.element
        container = containers[block.element]
        bits = inherited[element] | region_bits[element] | _text_features(block)
        if block is title:
            bits = bits | FEATURE_BITS["title"]
            marker_bits = 0
        elif element.tag in HEADINGS and _ARTICLE_END_PATTERN.fullmatch(
            block.text.lower()
        ):
            marker_bits |= FEATURE_BITS["after_afterword"] * (
                not bits & FEATURE_BITS["furniture"]
            )
        if bits & FEATURE_BITS["in_story"]:
            position_bit = FEATURE_BITS["after_story"]
        else:
            bits |= position_bit
        if bits & FEATURE_BITS["in_story"] and not bits & FEATURE_BITS["furniture"]:
            bits |= FEATURE_BITS["plain_story"]
        if landmark_bits & ~bits:
            bits |= FEATURE_BITS["outside_landmark"]
        features.append(
            bits
            | marker_bits
            | FEATURE_BITS["beside_previous"] * (container is prev_container)
        )
        prev_container = container
    return features


def _text_features(block: Block) -> int:
    text = block.text
    return (
        FEATURE_BITS.get(f"is_{block.element.tag}", 0)
        | FEATURE_BITS["length_0"] << bisect_left(_LENGTH_BIN_EDGES, len(text))
        | FEATURE_BITS["links_0"]
        << bisect_left(_LINK_DENSITY_BIN_EDGES, block.link_chars / len(text))
        | FEATURE_BITS["sentence"] * (text[-1] in ".!?。")
        | FEATURE_BITS["notice"]
        * (
            len(text) <= _LENGTH_BIN_EDGES[-1]
            and bool(_NOTICE_PATTERN.search(text.lower()))
        )
    )


def _inherited_features(
    elements: list[Element], blocks: list[Block]
) -> dict[Element | None, int]:
    """Map each element to the features its blocks inherit. ``furniture`` flags non-content sections."""
    char_counts: Counter[Element | None] = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    contains_h1_or_main = set()
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag in ("h1", "main") or element in contains_h1_or_main:
            contains_h1_or_main.update((element, element.parent))

    inherited = {None: FEATURE_BITS["always"]}
    for element in elements:
        parent_bits, tag = inherited[element.parent], element.tag
        sections = {
            _SECTION_BY_KEYWORD[name]
            for name in (tag, *element.names)
            if name in _SECTION_BY_KEYWORD
        }
        is_dominant = 2 * char_counts[element] > char_counts[None] or tag == "article"
        is_wrapper = char_counts[element] == char_counts[None] or (
            is_dominant and element in contains_h1_or_main
        )
        if tag == "body":
            sections = set()
        elif is_wrapper and tag not in _BOILERPLATE_TAGS:
            # Content wrappers are often named after other sections they contain, such as a sidebar.
            sections &= {"content"}
        elif element in contains_h1_or_main and (
            parent_bits & LANDMARK_MASK or _ARTICLE_KEYWORDS & {*element.names}
        ):
            sections.discard("header")
        bits = (
            parent_bits
            | FEATURE_BITS.get(f"in_{tag}", 0)
            | sum(FEATURE_BITS[f"marked_{section}"] for section in sections)
        )
        if sections - {"content"}:
            bits |= FEATURE_BITS["furniture"]
        if tag == "article" and parent_bits & FEATURE_BITS["in_article"]:
            bits |= FEATURE_BITS["nested_article"]
        inherited[element] = bits
    return inherited


def _find_main_article(blocks: list[Block], inherited: dict, containers: dict) -> tuple:
    """Return the highest-scoring text container, its enclosing article root and the title block."""
    content_blocks = [
        block
        for block in blocks
        if not inherited[block.element] & FEATURE_BITS["furniture"]
    ]
    titles = [block for block in content_blocks if block.element.tag == "h1"]
    non_link_chars: Counter[Element] = Counter()
    for block in content_blocks:
        non_link_chars[containers[block.element]] += len(block.text) - block.link_chars
    if not non_link_chars:
        return None, None, None
    title_containers = {containers[block.element] for block in titles}

    def score_container(container: Element) -> int:
        bits = inherited[container]
        signal_count = bool(bits & FEATURE_BITS["in_article"]) + bool(
            bits & FEATURE_BITS["marked_content"]
        )
        return (non_link_chars[container] + _LENGTH_BIN_EDGES[-1]) * 4 ** (
            signal_count + (container in title_containers)
        )

    main_container = max(non_link_chars, key=score_container)
    ancestors = list(_iter_self_and_ancestors(main_container))
    article = next(
        (element for element in reversed(ancestors) if element.tag == "article"), None
    )
    title_by_element: dict[Element, Block] = {}
    for block in titles:
        for element in _iter_self_and_ancestors(block.element):
            if title_by_element.setdefault(element, block) is not block:
                break
    common_ancestor = next(
        (element for element in ancestors if element in title_by_element),
        main_container,
    )
    return (
        main_container,
        article or common_ancestor,
        title_by_element.get(common_ancestor),
    )


def _find_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, Element]:
    """Map each element to the layout container that groups its text with adjacent paragraphs."""
    block_counts = Counter(block.element for block in blocks)
    parents = {element.parent for element in elements}
    containers = {}
    for element in elements:
        is_paragraph = (
            element.tag == "div"
            and block_counts[element] == 1
            and element not in parents
        )
        is_text_element = is_paragraph or element.tag in _TEXT_TAGS
        containers[element] = containers[element.parent] if is_text_element else element
    return containers


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
