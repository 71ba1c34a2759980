"""Select a page's article text from the slots of its host's template.

The article is the element whose slots contain the most prose. Link-heavy slots, and slots that
repeat the same few texts across a host, do not contribute. A class name such as "sidebar" also
marks an element as boilerplate, but host statistics override that if there is no better candidate.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import sqrt
from typing import NamedTuple

from ledgerlake.llm.html_templates import Template
from ledgerlake.llm.html_tokens import (
    HEADING_TAGS,
    KIND_MASK,
    OPEN,
    PROSE_TAGS,
    Element,
    Token,
)

# Class name prefixes that mark a page's main content.
ARTICLE_NAMES = ("article", "entry", "post", "story")

# Tags whose text can legitimately repeat across articles.
LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "li", "td", "th"}

# A slot is boilerplate above this link density, or below this ratio of distinct texts.
MAX_LINK_DENSITY = 0.5
MIN_DISTINCT_RATIO = 0.2

# Score multipliers for prose inside an article or main element, and right after the headline.
DECLARED_ARTICLE_BONUS = 3
HEADLINE_BONUS = 2

# Minimum length for text to count as prose rather than a byline or a counter.
MIN_PROSE_CHARS = 80

SENTENCE_ENDS = tuple('.!?…。！？"”')
STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")


@dataclass(slots=True)
class SlotStats:
    """Page-level or host-level statistics for a slot; ``boxes`` is its container count."""

    box: int
    boxes: int
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    variety: float = 1.0

    def is_links(self) -> bool:
        """Return whether the slot's link density exceeds ``MAX_LINK_DENSITY``."""
        return self.link_chars > MAX_LINK_DENSITY * self.chars

    def weight(self) -> float:
        """Score distinct prose per page, penalizing text split across containers, like comments."""
        prose_chars = 0 if self.is_links() else self.chars - self.link_chars
        return prose_chars * self.variety / sqrt(self.pages * self.boxes)


class TextBlock(NamedTuple):
    """A text token and its slot statistics; ``slot`` is None for template text."""

    token: Token
    slot: SlotStats | None


def slot_id(gap: int, role: int) -> int:
    """Return the slot id for a template gap and an element role."""
    return hash((gap, role))


def page_content_hash(tokens: Sequence[Token]) -> int:
    """Hash a page's main content for deduplication, ignoring counters and ads."""
    text_tokens = [
        token for token in tokens if token.text and not token.element.wrapper
    ]
    prose_tokens = [token for token in text_tokens if _is_prose(token)]
    headline_ids = [
        token.id for token in tokens if token.text and token.element.tag == "h1"
    ]
    if prose_tokens:
        return hash((*headline_ids, *(token.id for token in prose_tokens)))
    digit_free = [
        token
        for token in text_tokens
        if token.text == token.text.translate(STRIP_DIGITS_TABLE)
    ]
    return hash((*headline_ids, *(token.id for token in digit_free or text_tokens)))


def extract_article_text(
    tokens: list[Token], template: Template, host_slots: dict[int, SlotStats]
) -> str:
    """Extract a page's article text using its host's template and slot statistics."""
    elements = [token.element for token in tokens if token.id & KIND_MASK == OPEN]
    role_counts = Counter(element.role for element in elements)
    gaps, _ = template.nest([token.id for token in tokens])
    text_slots = [
        (token, None if gap is None else slot_id(gap, token.element.role))
        for token, gap in zip(tokens, gaps, strict=True)
        if token.text
    ]
    if _is_article_in_template(text_slots):
        return extract_article_text(tokens, Template([]), {})
    slots = _page_slots(text_slots, role_counts) | host_slots
    blocks = [TextBlock(token, slots.get(slot)) for token, slot in text_slots]
    scores = _score_containers(slots.values())
    containers = _candidate_containers(elements, scores, host_slots.values())
    article = (
        _find_article(containers, blocks, scores, role_counts) if containers else None
    )

    article_elements = (
        {article, *_find_continuations(article, containers, scores)}
        if article
        else set()
    )
    for element in elements:
        if element.parent in article_elements:
            article_elements.add(element)
    start = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.token.element in article_elements
        ),
        None,
    )
    body = _extract_body(
        [block for block in blocks if block.token.element in article_elements], article
    )
    has_headline = bool(body) and body[0].element.tag == "h1"
    intro = [] if has_headline else _extract_headline_and_lead(blocks[:start], article)
    return "\n".join(token.text for token in intro + body)


def _is_article_in_template(text_slots: Sequence[tuple[Token, int | None]]) -> bool:
    """Return whether the template includes the article, as when all pages are near duplicates."""
    article_texts = [
        (t, slot)
        for t, slot in text_slots
        if t.element.article and not t.element.wrapper
    ]
    net_slot_chars = sum(
        len(token.text) * (1 if slot else -1) for token, slot in article_texts
    )
    return net_slot_chars < 0 and not any(
        slot and token.element.tag == "h1" for token, slot in text_slots
    )


def _page_slots(
    text_slots: Sequence[tuple[Token, int | None]], role_counts: Counter
) -> dict[int, SlotStats]:
    slots = {}
    for token, slot in (pair for pair in text_slots if pair[1] is not None):
        if slot not in slots:
            container_role = token.element.box.role
            slots[slot] = SlotStats(container_role, role_counts[container_role])
        slots[slot].chars += len(token.text)
        slots[slot].link_chars += token.link_chars
    return slots


def _score_containers(slots: Iterable[SlotStats]) -> dict[int, float]:
    scores = defaultdict(float)
    for slot in slots:
        scores[slot.box] += slot.weight()
    return scores


def _candidate_containers(
    elements: Sequence[Element],
    scores: dict[int, float],
    host_slots: Iterable[SlotStats],
) -> list[Element]:
    """Return containers with prose; if all are weak, allow those only hinted to be boilerplate.

    A fallback container must occur once per page of the host and have enough distinct prose.
    """
    containers = [
        element
        for element in elements
        if scores.get(element.role) and not element.wrapper
    ]
    if any(
        container.article or scores[container.role] >= MIN_PROSE_CHARS
        for container in containers
    ):
        return containers
    content_roles = {
        s.box
        for s in host_slots
        if s.pages == s.boxes and s.weight() >= 2 * MIN_PROSE_CHARS
    }
    return [
        e for e in elements if e.role in content_roles and not e.is_excluded
    ] or containers


def _find_article(
    containers: list[Element],
    blocks: Sequence[TextBlock],
    scores: dict[int, float],
    role_counts: Counter,
) -> Element:
    lead = _find_lead_container(blocks)

    def score_candidate(container: Element) -> tuple[float, int]:
        bonus = (DECLARED_ARTICLE_BONUS if container.is_declared else 1) * (
            HEADLINE_BONUS if container is lead else 1
        )
        return scores[container.role] * bonus, container.chars

    best = max(containers, key=score_candidate)
    if best.article and not best.wrapper:
        return best.article
    block_lengths = {len(token.text) for token, _ in blocks}
    if best is lead and best.chars in block_lengths:
        # A single paragraph before a higher-scoring sibling is just that sibling's lead.
        siblings = [
            other
            for other in containers[containers.index(best) :]
            if other.parent is best.parent
        ]
        best = max(siblings, key=lambda other: scores[other.role])
    # A container with a repeated role is only a section, paragraph or cell of the article.
    is_single_block = best.chars in block_lengths
    while role_counts[best.role] > 1 and (
        best.name or best.tag == "section" or is_single_block
    ):
        best, is_single_block = best.parent, is_single_block and best.tag in (
            "td",
            "th",
        )
    return best


def _find_continuations(
    article: Element, containers: Sequence[Element], scores: dict[int, float]
) -> list[Element]:
    """Return the sibling containers that continue the article's prose.

    Both must be sections, or share a parent that is a declared article or contains the headline.
    """
    parent = article.parent
    is_parent_article = bool(
        parent and parent.parent and parent.titles > article.titles == 0
    )
    return [
        container
        for container in containers
        if container.parent is parent
        and scores[container.role] >= MIN_PROSE_CHARS
        and (is_parent_article or container.tag == article.tag == "section")
    ]


def _find_lead_container(blocks: Sequence[TextBlock]) -> Element | None:
    has_headline = False
    for token, slot in blocks:
        if has_headline and slot and _is_prose(token) and not token.element.wrapper:
            return token.element.box
        has_headline |= bool(slot) and _is_headline(token)
    return None


def _extract_body(blocks: Sequence[TextBlock], article: Element | None) -> list[Token]:
    """Return the article's text tokens with boilerplate filtered out."""
    keep_flags = [_belongs_to_article(block, article) for block in blocks]
    first_kept_index = keep_flags.index(True) if True in keep_flags else len(keep_flags)
    body, next_is_kept = [], False
    for index in reversed(range(len(blocks))):
        token = blocks[index].token
        keep = keep_flags[index]
        if keep is None and token.element.tag in HEADING_TAGS:
            keep = next_is_kept
        elif keep is None:
            is_closing_line = (
                not blocks[index].slot and token.element.tag not in LABEL_TAGS
            )
            is_between_content = first_kept_index < index and next_is_kept
            keep = is_between_content or (article.is_declared and not is_closing_line)
        body += [token] * keep
        # Keep a heading that an ad separates from its content, but not one above a list of links.
        is_inline_boilerplate = (
            token.element.wrapper is not article.wrapper and not token.link_chars
        )
        next_is_kept = keep or (next_is_kept and is_inline_boilerplate)
    return body[::-1]


def _belongs_to_article(block: TextBlock, article: Element) -> bool | None:
    """Return whether a block is article content, or None if that depends on adjacent blocks."""
    element, slot = block.token.element, block.slot
    is_boilerplate = element.is_excluded or element.wrapper is not article.wrapper
    if is_boilerplate and not _is_section_intro(block.token):
        return False
    is_label = element.tag in LABEL_TAGS
    is_body_text = element.tag in PROSE_TAGS and not element.name
    if slot is None:
        may_repeat = is_label or (is_body_text and element.box is article)
        return (
            None
            if may_repeat and element.tag != "h1" and not block.token.link_chars
            else False
        )
    if not slot.is_links():
        return slot.variety >= MIN_DISTINCT_RATIO or is_body_text or is_label
    is_plain = (is_body_text or is_label) and not _has_named_wrapper(element, article)
    if is_plain and slot.variety >= MIN_DISTINCT_RATIO:
        return True if slot.pages == 1 and element.tag != "li" else None
    return False


def _has_named_wrapper(element: Element, article: Element) -> bool:
    """Return whether an element is in a named list or a separate, named, link-heavy container."""
    container = element.box
    is_link_container = (
        container is not article
        and container.name
        and 2 * container.link_chars > container.chars
    )
    return bool(is_link_container or (element.tag == "li" and element.parent.name))


def _extract_headline_and_lead(
    preceding_blocks: Sequence[TextBlock], article: Element | None
) -> list[Token]:
    """Return the headline and lead before the article element, or else a lead from a sibling."""
    lead = []
    for token, slot in reversed(preceding_blocks):
        if slot and _is_headline(token):
            return [token, *reversed(lead)]
        is_page_specific = slot and slot.weight() and slot.variety >= MIN_DISTINCT_RATIO
        is_sentence = _is_prose(token) or token.text.endswith(SENTENCE_ENDS)
        if is_page_specific and is_sentence and not token.element.wrapper:
            lead.append(token)
    if not article or article.tag == "article":
        return []
    return [t for t in lead if _is_prose(t) and t.element.box.parent is article.parent][
        :1
    ]


def _is_headline(token: Token) -> bool:
    return token.element.tag == "h1" and (
        not token.element.wrapper or _is_section_intro(token)
    )


def _is_section_intro(token: Token) -> bool:
    """Whether furniture is the heading or lead in the header of an article or of a section."""
    header = token.element.wrapper
    parent = header.parent
    has_article_name = header.name.startswith(ARTICLE_NAMES) or parent.name.startswith(
        ARTICLE_NAMES
    )
    return (
        (token.element.tag in HEADING_TAGS or _is_prose(token))
        and (header.tag == "header" or header.name.endswith("header"))
        and (parent.is_declared or parent.tag == "section" or has_article_name)
    )


def _is_prose(token: Token) -> bool:
    return len(token.text) - token.link_chars >= MIN_PROSE_CHARS
