"""Extract features from a block's ancestors, text and position on the page."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

from txlens.llm.webpages.blocks import CONTENT, HEADINGS, Block, Element

# Phrases that are typical of the boilerplate around an article.
BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|copyright|cookie|privacy policy|terms of|subscribe|newsletter|sign (?:in|up)|log in"
    r"|advertisement|sponsored|share this|related|read more|comments|reply|wrote:|says:|posted by"
)
_MAX_BOILERPLATE_LENGTH = 300
# Includes "form" because some pages wrap all their content in a single form.
_UNINFORMATIVE_SECTIONS = frozenset({CONTENT, "none", "form"})
_WRAPPER_TAGS = frozenset("blockquote dl ol table tbody thead tr ul".split())


def _find_container(block: Block) -> Element:
    """Return the element that contains the block and its sibling paragraphs, skipping wrapper tags."""
    element = block.element.parent or block.element
    for _ in _WRAPPER_TAGS:
        if element.tag in _WRAPPER_TAGS:
            element = element.parent
    return element


def _find_headline_index(blocks: Sequence[Block]) -> int:
    """Return the index of the most likely headline, or -1. Prefers top-level headings in a content section."""

    def rank_key(index: int) -> tuple[bool, bool, int]:
        text, element, _ = blocks[index]
        return (
            CONTENT in element.parts,
            element.tag == "h1",
            len(text) * (element.tag == "h1"),
        )

    candidates = (
        index
        for index, (_, element, link_density) in enumerate(blocks)
        if link_density < 0.5
        and (element.tag == "h1" or element.tag == "h2" and CONTENT in element.parts)
        and element.parts <= _UNINFORMATIVE_SECTIONS | {"header"}
    )
    return max(candidates, key=rank_key, default=-1)


def _find_main_container(
    blocks: Sequence[Block], containers: Sequence[Element], headline_index: int
) -> Element:
    """Return the container with the most non-link text, favouring those near the headline and outside boilerplate."""
    scores: Counter[Element] = Counter()
    for index, (block, container) in enumerate(zip(blocks, containers)):
        is_near_headline = 0 <= headline_index <= index and containers[
            headline_index
        ] in (container, container.parent)
        weight = (1 if block.element.parts <= _UNINFORMATIVE_SECTIONS else 0.001) * (
            20 if is_near_headline else 1
        )
        scores[container] += weight * len(block.text) * (1 - block.link_share)
    return max(scores, key=scores.get)


def block_features(blocks: Sequence[Block]) -> Iterator[list[str]]:
    """Yield the feature names for each block of a page."""
    if not blocks:
        return
    headline_index = _find_headline_index(blocks)
    containers = [_find_container(block) for block in blocks]
    main = _find_main_container(blocks, containers, headline_index)
    main_blocks = (
        block for block, container in zip(blocks, containers) if container is main
    )
    paragraph_tag = max(main_blocks, key=lambda block: len(block.text)).element.tag
    for index, (text, element, link_density) in enumerate(blocks):
        if main.holds(index):
            location = "core" if containers[index] is main else "below"
        else:
            location = (
                "beside"
                if main.parent.holds(index) and main.parent.tag not in ("body", "html")
                else "apart"
            )
        headline_side = (
            "none"
            if headline_index < 0
            else (index > headline_index) - (index < headline_index)
        )
        block_type = "heading" if element.tag in HEADINGS else element.tag
        length_bucket = min((text.count(" ") + 1).bit_length(), 7)
        link_bucket = int(link_density * 3.99)
        extra_sections = element.parts - main.parts - {"none"}
        features = [
            "block",
            f"tag={element.tag}",
            f"part={element.part}",
            f"place={location}",
            f"place={location},kind={block_type}",
            f"place={location},part={element.part}",
            f"place={location},container={containers[index].tag}",
            f"part={element.part},kind={block_type},in_content={CONTENT in element.parts}",
            f"tag={element.tag},parent={element.parent and element.parent.tag}",
            f"headline={headline_side}",
            f"as_paragraphs={element.tag == paragraph_tag},place={location}",
            f"length={length_bucket}",
            f"links={link_bucket}",
            f"sentence={text[-1] in '.!?。'}",
            *(f"ancestor={tag}" for tag in element.tags),
            *(f"within={section}" for section in element.parts),
            *(f"own={section}" for section in extra_sections),
        ]
        if headline_index >= 0 and containers[headline_index].holds(index):
            features.append(
                f"with_headline={containers[index] is containers[headline_index]}"
            )
        if len(text) <= _MAX_BOILERPLATE_LENGTH and BOILERPLATE_PATTERN.search(
            text.lower()
        ):
            features.append(f"stock,place={location}")
        yield sorted(features)
