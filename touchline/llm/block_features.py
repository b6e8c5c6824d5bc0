"""Extract features for each leaf block from its ancestors' tags and names, its text, and its position in the page.

A block's features are encoded as an integer bitmask, with bits in the order of ``FEATURES``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from touchline.llm.dom_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Page,
    parse_attributes,
    is_hidden,
)

# Page sections and the keywords that identify them in tags, classes, ids and roles.
SECTION_KEYWORDS = {
    "content": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar topnav",
    "header": "banner branding header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice notification popup",
    "advert": "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts promo sponsor sponsored",
    "form": "button form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "tools": "byline share sharing social tags",
    "hidden": "hidden",
}
_LENGTHS, _LINK_SHARES = 10, 5
FEATURES = (
    "any",
    *(f"in {tag}" for tag in (*PARAGRAPH_TAGS, *CONTAINER_TAGS)),
    *(f"is {tag}" for tag in (*PARAGRAPH_TAGS, *CONTAINER_TAGS)),
    *(f"part {section}" for section in SECTION_KEYWORDS),
    *("in furniture", "in a header of content", "in a nested article"),
    *(
        "in the core",
        "child of the core",
        "beside the core",
        "before the core",
        "after the core",
    ),
    *(
        "with the headline",
        "in the marked article",
        "before the headline",
        "headline",
        "starts the title",
    ),
    *("ends a sentence", "stock phrase", "among links", "only paragraph"),
    *(f"length {bucket}" for bucket in range(_LENGTHS)),
    *(f"links {bucket}" for bucket in range(_LINK_SHARES)),
)
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
# Types of transition from the previous block to the current one.
LINK_TYPES = (
    "first",
    "same container",
    "adjacent container",
    "distant container",
    "other part",
)

_KEYWORD_BITS = {
    word: FEATURE_BITS[f"part {section}"]
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_CONTENT = FEATURE_BITS["part content"]
_HEADER = FEATURE_BITS["part header"]
_BOILERPLATE_MASK = sum(set(_KEYWORD_BITS.values())) - _CONTENT
# Paragraphs inside lists and quotations are attributed to the enclosing container.
_TRANSPARENT_TAGS = frozenset(
    (*PARAGRAPH_TAGS, "blockquote", "dl", "figure", "hgroup", "ol", "ul")
)
# Skip names like "has-sidebar", "overflow-hidden" and "hidden-xs", which describe an element's children or layout.
_NAME_TOKEN_PATTERN = re.compile(
    r"(?:has|no|overflow|with|without)[-_][\w-]+|hidden-(?:xs|sm|md|lg|xl|print)|([A-Z]?[a-z]+|[A-Z]+(?![a-z]))"
)
_TOPIC_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|topic)-\S+")
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    "©|advertisement|cookie|log in|newsletter|privacy|read more|reply|rights reserved|sign up"
)
_SHORT_LENGTH_LIMIT = 256


class BlockFeatures(NamedTuple):
    """The text, feature bitmask and transition type (an index into ``LINK_TYPES``) of each block in a page."""

    texts: list[str]
    features: list[int]
    links: list[int]


def describe(source: str) -> BlockFeatures:
    """Split a page into blocks and extract their features.

    The main container ("core" in feature names) has the most non-link text of its own outside boilerplate sections.
    The headline is the last ``h1`` at or before the main container's first block, if there is one.
    """
    page = Page(source, _get_element_section_mask)
    elements, blocks = page.elements, page.blocks
    if not blocks:
        return BlockFeatures([], [], [])
    containers = [0]
    for index, element in enumerate(elements[1:], start=1):
        containers.append(
            containers[element.parent] if element.tag in _TRANSPARENT_TAGS else index
        )
    block_containers = [containers[block.element] for block in blocks]
    ancestor_masks = _ancestor_features(page)

    prose_chars, link_chars, block_counts = ([0] * len(elements) for _ in range(3))
    for block, container in zip(blocks, block_containers):
        prose_chars[container] += len(block.text) - block.linked
        link_chars[container] += block.linked
        block_counts[container] += 1

    def score_container(container: int) -> tuple:
        is_content = bool(elements[container].cues & _CONTENT)
        return not ancestor_masks[container] & _BOILERPLATE_MASK, prose_chars[
            container
        ] * min(block_counts[container], 3) * (1 + 4 * is_content)

    main_container = max(dict.fromkeys(block_containers), key=score_container)
    main_start = block_containers.index(main_container)
    headline_index = max(
        (i for i in range(main_start + 1) if elements[blocks[i].element].tag == "h1"),
        default=main_start,
    )
    position_masks = _position_features(
        page, main_container, blocks[headline_index].element
    )

    features, links = [], []
    for i, (block, container) in enumerate(zip(blocks, block_containers)):
        tag = elements[block.element].tag
        bits = (
            ancestor_masks[block.element]
            | FEATURE_BITS.get(f"is {tag}", 0)
            | _text_features(block, page.title)
        )
        if not bits & _BOILERPLATE_MASK:
            bits |= position_masks[block.element] | FEATURE_BITS[
                "child of the core"
            ] * (container == main_container)
        if not bits & FEATURE_BITS["in the core"]:
            bits |= FEATURE_BITS[
                "before the core" if i < main_start else "after the core"
            ]
        if i < headline_index or i == headline_index and tag == "h1":
            bits |= FEATURE_BITS[
                "headline" if i == headline_index else "before the headline"
            ]
        if link_chars[container] > prose_chars[container]:
            bits |= FEATURE_BITS["among links"]
        if block_counts[container] == 1:
            bits |= FEATURE_BITS["only paragraph"]
        links.append(
            _transition_type(
                page, block_containers[i - 1], container, features[-1] ^ bits
            )
            if i
            else 0
        )
        features.append(bits)
    return BlockFeatures([block.text for block in blocks], features, links)


def _get_element_section_mask(tag: str, attributes: str) -> int:
    """Return the bitmask of sections an element's names match. Boilerplate takes precedence, as in ``comment-content``.

    Names derived from the page's topic are ignored: heading ids, and classes like ``tag-social`` on content elements.
    """
    if not attributes and tag.isalnum():
        return _KEYWORD_BITS.get(tag, 0)
    values = parse_attributes(attributes)
    name_attributes = (
        ("class", "role", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    hidden = is_hidden(attributes) or values.get("aria-hidden", "").lower() == "true"
    names = " ".join(
        [
            tag,
            *(values[name] for name in name_attributes if name in values),
            "hidden" * hidden,
        ]
    )
    section_mask = _names_to_section_mask(names)
    if (
        section_mask & _BOILERPLATE_MASK
        and _names_to_section_mask(_TOPIC_CLASS_PATTERN.sub("", names)) == _CONTENT
    ):
        return _CONTENT
    return section_mask & _BOILERPLATE_MASK or section_mask


def _names_to_section_mask(names: str) -> int:
    return sum(
        {
            _KEYWORD_BITS.get(word.lower(), 0)
            for word in _NAME_TOKEN_PATTERN.findall(names)
        }
    )


def _ancestor_features(page: Page) -> list[int]:
    """Return each element's feature bitmask, derived from its own and its ancestors' tags and names.

    An element that wraps most of the text is not treated as boilerplate, regardless of its name, if it contains an
    ``h1`` or is a long form, because some sites wrap the whole page in such an element.
    """
    elements = page.elements
    text_lengths = [0] * len(elements)
    has_h1_or_main = [element.tag in ("h1", "main") for element in elements]
    for block in page.blocks:
        text_lengths[block.element] += len(block.text)
    for index in range(len(elements) - 1, 0, -1):
        text_lengths[elements[index].parent] += text_lengths[index]
        has_h1_or_main[elements[index].parent] |= has_h1_or_main[index]

    ancestor_masks = [FEATURE_BITS["any"]]
    for element, length, wraps_main in zip(
        elements[1:], text_lengths[1:], has_h1_or_main[1:]
    ):
        parent_mask = ancestor_masks[element.parent]
        element_mask = FEATURE_BITS.get(f"in {element.tag}", 0) | element.cues
        if element.cues == _HEADER and parent_mask & _CONTENT:
            element_mask = FEATURE_BITS["in a header of content"]
        elif element.cues & _BOILERPLATE_MASK:
            is_wrapper = (
                wraps_main
                and 2 * length > text_lengths[0]
                or element.tag == "form"
                and length > max(0.8 * text_lengths[0], _SHORT_LENGTH_LIMIT)
            )
            element_mask = (
                0
                if is_wrapper and element.cues != _HEADER
                else element_mask | FEATURE_BITS["in furniture"]
            )
        if parent_mask & element_mask & FEATURE_BITS["in article"]:
            element_mask |= FEATURE_BITS["in a nested article"]
        ancestor_masks.append(parent_mask | element_mask)
    return ancestor_masks


def _position_features(page: Page, main_container: int, headline: int) -> list[int]:
    """Flag the elements inside the main container, its parent, and its lowest common ancestor with the headline.

    The "marked article" is the main container if its tag or name indicates content, else its nearest ``article`` ancestor.
    """
    elements = page.elements
    common_ancestor = main_container
    while common_ancestor != headline:
        common_ancestor, headline = (
            min(common_ancestor, headline),
            elements[max(common_ancestor, headline)].parent,
        )
    article = main_container
    while (
        article
        and elements[article].tag != "article"
        and not elements[main_container].cues & _CONTENT
    ):
        article = elements[article].parent
    position_masks = [0] * len(elements)
    position_masks[article] = FEATURE_BITS["in the marked article"] * (article > 0)
    position_masks[main_container] |= FEATURE_BITS["in the core"]
    position_masks[elements[main_container].parent] |= FEATURE_BITS["beside the core"]
    position_masks[common_ancestor] |= FEATURE_BITS["with the headline"]
    for index, element in enumerate(elements):
        position_masks[index] |= position_masks[element.parent]
    return position_masks


def _text_features(block: Block, title: str) -> int:
    text = block.text
    bits = FEATURE_BITS["length 0"] << min((len(text) // 2).bit_length(), _LENGTHS - 1)
    bits |= FEATURE_BITS["links 0"] << -(
        -block.linked * (_LINK_SHARES - 1) // len(text)
    )
    if text[-1] in '.!?…。"”':
        bits |= FEATURE_BITS["ends a sentence"]
    if len(text) < _SHORT_LENGTH_LIMIT and _BOILERPLATE_PHRASE_PATTERN.search(
        text.lower()
    ):
        bits |= FEATURE_BITS["stock phrase"]
    if 3 * len(text) > len(title) and title.startswith(text):
        bits |= FEATURE_BITS["starts the title"]
    return bits


def _transition_type(
    page: Page, prev_container: int, container: int, changed_bits: int
) -> int:
    if changed_bits & (_BOILERPLATE_MASK | _CONTENT):
        return LINK_TYPES.index("other part")
    if prev_container == container:
        return LINK_TYPES.index("same container")
    shared_elements = {prev_container, page.elements[prev_container].parent} & {
        container,
        page.elements[container].parent,
    }
    return LINK_TYPES.index(
        "adjacent container" if shared_elements else "distant container"
    )
