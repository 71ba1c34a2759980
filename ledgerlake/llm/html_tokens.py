"""Tokenize an HTML page into block-level start tags, end tags and text.

Token ids depend on the DOM path. An element's role is a hash of the tags and class names on the
path to it, and a text token's id is a hash of its text and its element's role.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

# The token kind, stored in the two lowest bits of its id.
OPEN, CLOSE, TEXT = range(3)
KIND_MASK = 3

# HTML tag names, grouped by how they are parsed.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
UNRENDERED_TAGS = "|".join(
    "audio button iframe noscript script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags that structure body text. Any other block element is a container that may hold an article.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

# Tags that declare main content, and tags and ARIA roles that declare boilerplate.
ARTICLE_TAGS = ("article", "main")
BOILERPLATE_TAGS = frozenset("aside dialog footer header label menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "banner complementary contentinfo dialog navigation search".split()
)

# Words in a class or id that suggest boilerplate. BOILERPLATE_WORDS count in any name. Ambiguous
# words, as in "share-price", count only if the rest of the name describes layout.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments
    consent cookie cookies footer masthead nav navbar newsletter pagination popup promo sidebar
    signup sponsored subscribe""".split()
)
AMBIGUOUS_WORDS = frozenset(
    """advertising banner copyright header menu modal navigation notice related replies reply share
    sharing social sponsor widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area article articles bar block blog body bottom box button buttons container content entry
    global icons inline inner item items left link links list main media page panel post posts
    primary right section side site stories story text this title tools top wrap wrapper""".split()
)

# Boilerplate signal from an element's markup: none, an overridable hint, or explicit exclusion.
UNMARKED, HINTED, EXCLUDED = range(3)

MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({UNRENDERED_TAGS})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)(?:>|\Z)
    | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z\d]+|[A-Z\d]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")

# A character reference with more digits than any code point has, apart from leading zeros.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``name`` is its first class, or else its id, without serial numbers.

    Counts include descendants; ``titles`` counts h1, article and main elements. Among the element
    and its ancestors, ``box`` is the nearest non-prose container, ``article`` the nearest article,
    and ``wrapper`` the outermost boilerplate element.
    """

    tag: str
    name: str
    role: int
    parent: "Element | None"
    mark: int = UNMARKED
    chars: int = 0
    link_chars: int = 0
    titles: int = 0
    box: "Element | None" = None
    article: "Element | None" = None
    wrapper: "Element | None" = None
    is_declared: bool = False
    is_excluded: bool = False


@dataclass(slots=True)
class Token:
    """A start tag, end tag or text block of ``element``; ``link_chars`` is its link text length."""

    id: int
    element: Element
    text: str = ""
    link_chars: int = 0


def page_tokens(html: str) -> list[Token]:
    """Tokenize a page, closing every element even if the markup is malformed."""
    tokenizer, position = _PageTokenizer(), 0
    for markup in MARKUP.finditer(html):
        if markup.start() > position:
            tokenizer.text(html[position : markup.start()])
        position = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
    tokenizer.text(html[position:])
    return tokenizer.finish()


class _PageTokenizer:
    """Builds a page's tokens from its tags and text, in linear time regardless of nesting depth."""

    def __init__(self):
        self._elements = [Element("body", "", 0, None)]
        self._open = self._elements[:]
        self._open_tags = defaultdict(int)
        self._tokens = [Token(OPEN, self._open[0])]
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Tag of the current inline boilerplate element, repeated once per nesting level.
        self._marked: list[str] = []
        self._mark = UNMARKED
        self._has_unmarked_text = False

    def text(self, raw: str) -> None:
        if self._marked and self._mark == EXCLUDED:
            return
        text = unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._parts.append(text)
        self._has_unmarked_text |= not (self._marked or text.isspace()) and bool(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            self._end_text()
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            if tag != "hr":
                self._begin(tag, *_classify_element(tag, attributes))
        elif tag == "br":
            self._end_line()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif self._marked:
            self._marked += [tag] * (tag == self._marked[0])
        elif (
            tag not in VOID_TAGS
            and tag not in ("html", "body")
            and self._open[-1].tag != "pre"
        ):
            _, self._mark = _classify_element(tag, attributes)
            self._marked = [tag] * (
                self._mark != UNMARKED and not attributes.endswith("/")
            )

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
            if self._open_tags[tag]:
                while self._close().tag != tag:
                    continue
        elif tag == "a":
            self._in_link = False
        elif tag in self._marked[:1]:
            self._marked.pop()

    def finish(self) -> list[Token]:
        """Close open elements, propagate inherited fields from parents, and return the tokens."""
        self._end_text()
        while self._open:
            self._close()
        root = root.box = self._elements[0]
        for element in self._elements[1:]:
            parent = element.parent
            is_boilerplate = element.mark != UNMARKED and not _wraps_content(
                element, root
            )
            element.box = parent.box if element.tag in PROSE_TAGS else element
            element.article = element if element.tag == "article" else parent.article
            element.wrapper = parent.wrapper or (element if is_boilerplate else None)
            element.is_declared = parent.is_declared or element.tag in ARTICLE_TAGS
            element.is_excluded = parent.is_excluded or element.mark == EXCLUDED
        return self._tokens

    def _begin(self, tag: str, name: str, mark: int) -> None:
        parent = self._open[-1]
        role = _token_id(f"{tag} {name}", parent.role)
        element = Element(
            tag, name, role, parent, mark, titles=tag == "h1" or tag in ARTICLE_TAGS
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._tokens.append(Token(role | OPEN, element))

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._tokens.append(Token(element.role | CLOSE, element))
        if element.parent and element.mark != EXCLUDED:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
        if element.parent and (element.mark != EXCLUDED or element.tag == "header"):
            element.parent.titles += element.titles
        return element

    def _end_text(self) -> None:
        self._end_line()
        self._marked = []

    def _end_line(self) -> None:
        """Flush buffered text. An inline boilerplate hint applies only if it covers the line."""
        if self._parts:
            if self._has_unmarked_text:
                element = self._open[-1]
                text = " ".join("".join(self._parts).split())
                link_chars = (
                    0 if element.tag == "h1" else min(self._link_chars, len(text))
                )
                element.chars += len(text)
                element.link_chars += link_chars
                text_id = _token_id(text, element.role) | TEXT
                self._tokens.append(Token(text_id, element, text, link_chars))
            self._parts, self._link_chars, self._has_unmarked_text = [], 0, False


def _wraps_content(element: Element, root: Element) -> bool:
    """Return whether a ``HINTED`` element contains the article and most of the non-link text."""
    has_most_text = (
        2 * (element.chars - element.link_chars) > root.chars - root.link_chars
    )
    has_article = element.titles > 0 if root.titles else element.tag == "form"
    return (
        element.mark == HINTED
        and has_most_text
        and has_article
        and not element.parent.article
    )


def _classify_element(tag: str, raw_attributes: str) -> tuple[str, int]:
    """Return an element's name and its boilerplate mark."""
    if not raw_attributes and tag != "form":
        return "", EXCLUDED if tag in BOILERPLATE_TAGS else UNMARKED
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE.findall(raw_attributes)
    }
    # The id of a heading or section is usually just a slug of its title.
    keys = ("class",) if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attributes.get(key, "") for key in keys).split()
    mark = (
        HINTED
        if tag == "form" or any(_is_boilerplate_hint(name, tag) for name in names)
        else UNMARKED
    )
    if (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or INVISIBLE_STYLE.search(attributes.get("style", ""))
    ):
        mark = EXCLUDED
    return SERIAL_NUMBER.sub("", names[0]) if names else "", mark


def _is_boilerplate_hint(name: str, tag: str) -> bool:
    words = {
        word.lower() for word in NAME_WORD.findall(name) if not word.isdigit()
    } - LAYOUT_WORDS
    # In names such as "has-sidebar", the keyword does not describe the element itself.
    if not words or words & {"has", "with", "no", "tag", "category"}:
        return False
    is_strong_hint = tag != "section" and not words.isdisjoint(BOILERPLATE_WORDS)
    return is_strong_hint or words <= BOILERPLATE_WORDS | AMBIGUOUS_WORDS


def _token_id(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 3 << 2
