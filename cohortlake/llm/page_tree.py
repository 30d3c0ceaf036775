"""Parse an HTML page into an element tree and the text blocks attached to its elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by layout role.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd caption figcaption summary".split()
)
_CONTAINER_TAGS = frozenset(
    """article main section div center blockquote address figure details fieldset hgroup
    ul ol dl table thead tbody tfoot tr td th""".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_NON_TEXT_TAGS = frozenset(
    """title script style noscript template svg canvas iframe object audio video
    button select textarea""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = _HEADING_TAGS - {"h1"}
_DOCUMENT_TAGS = frozenset("html head body".split())
_BLOCK_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Open elements that a start tag implicitly closes. Any block tag closes a paragraph or heading.
_CLOSED_BY_ANY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": _CLOSED_BY_ANY_BLOCK | {"li"},
    "dt": _CLOSED_BY_ANY_BLOCK | {"dt", "dd"},
    "dd": _CLOSED_BY_ANY_BLOCK | {"dt", "dd"},
    "td": _CLOSED_BY_ANY_BLOCK | {"td", "th"},
    "th": _CLOSED_BY_ANY_BLOCK | {"td", "th"},
    "tr": _CLOSED_BY_ANY_BLOCK | {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate, followed by weaker signals.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo sidebar aside complementary widget form
    notice cookie cookies consent gdpr popup modal dialog alertdialog
    ad ads advert adverts advertisement sponsored promo
    login signup subscribe newsletter comment comments reply replies respond""".split()
)
_SUSPECT_WORDS = _BOILERPLATE_WORDS | frozenset(
    """copyright legal disclaimer side rail related recommended popular trending alert
    advertising sponsor search share sharing social discussion responses""".split()
)
# Words that describe position or shape rather than purpose, such as "bar" in "cookie-bar".
_LAYOUT_WORDS = frozenset(
    """site page main global primary secondary top bottom left right inline user reader
    box bar slot unit area block panel container section list item""".split()
)
# Class prefixes that describe an element's state or topic, as in "has-sidebar".
_QUALIFIERS = frozenset("has with no is tag category".split())
# Headings that introduce boilerplate, for pages without informative class names.
_BOILERPLATE_HEADING = re.compile(
    r"\W*(\d+ |all |readers?\W+)?(comments?|replies|leave a (comment|reply)|advertisement"
    r"|\d+ responses?|(related|popular|more) (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Its counts and ``points`` are populated when the tree is scored.

    ``is_furniture`` means that its tag, labels or heading identify it as boilerplate.
    ``is_doubtful`` means that it is possibly boilerplate.
    """

    tag: str
    parent: "Element | None"
    names: frozenset[str] = frozenset()
    classes: str | None = None
    first_block: int = 0
    is_furniture: bool = False
    is_doubtful: bool = False
    is_headed: bool = False
    is_unseen: bool = False
    in_link: bool = False
    block: "Element | None" = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0


@dataclass(slots=True)
class Block:
    """A span of whitespace-normalised text and its nearest enclosing block element."""

    element: Element
    text: str
    link_chars: int
    links: int


def _split_name(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(name)]


def _extract_labels(attributes: dict[str, str | None]) -> list[set[str]]:
    """Return the words of each class, id, role and itemprop that has no qualifier prefix."""
    labels = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    tokenized = filter(None, map(_split_name, labels.split()))
    return [set(words) for words in tokenized if words[0] not in _QUALIFIERS]


def _is_boilerplate_label(words: set[str]) -> bool:
    """Return whether a label describes only boilerplate: "cookie-bar", but not "cookie-recipe"."""
    return bool(words & _BOILERPLATE_WORDS) and words - _SUSPECT_WORDS <= _LAYOUT_WORDS


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._top = Element("body", None)
        self._top.block = self._top
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_sizes: list[int] = []
        self.elements = [self._top]
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._top.block
                link_chars = min(sum(self._link_sizes), len(text))
                if element.tag in _HEADING_TAGS:
                    self._name_by_heading(element.parent.block, element.tag, text)
                self.blocks.append(
                    Block(element, text, link_chars, len(self._link_sizes))
                )
            self._pieces, self._link_sizes = [], []

    def _name_by_heading(self, container: Element, tag: str, text: str) -> None:
        """Reclassify a container by its leading heading.

        The heading can mark it as boilerplate, or show that a label like "cookies" is just a topic.
        """
        if container.first_block < len(self.blocks):
            return
        container.is_headed = True
        if (
            tag in _SUBHEADING_TAGS
            and self.blocks
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            container.is_furniture = True
        elif (
            container.tag == "section"
            and container.names == set(_split_name(text))
            and not container.classes
        ):
            container.is_furniture = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._top.is_unseen and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag == "a" and self._top.tag == "a":
            self.handle_endtag("a")
        if tag in _BLOCK_TAGS and self._top.is_unseen == self._top.block.is_unseen:
            while self._top.block.tag in _IMPLICITLY_CLOSED_BY.get(
                tag, _CLOSED_BY_ANY_BLOCK
            ):
                self.handle_endtag(self._top.block.tag)
        parent, attributes = self._top, dict(attrs)
        labels = _extract_labels(attributes) if attrs and tag in _BLOCK_TAGS else []
        self._top = element = Element(tag, parent, frozenset().union(*labels))
        self._open[tag] += 1
        element.classes, element.first_block = attributes.get("class"), len(self.blocks)
        # A header inside <article> or <main> contains the headline, so it is not boilerplate.
        exempt_words = (
            {"header"} if self._open["article"] or self._open["main"] else set()
        )
        signals = [
            label - exempt_words for label in (*labels, {tag} & _BOILERPLATE_TAGS)
        ]
        element.is_furniture = any(map(_is_boilerplate_label, signals))
        element.is_doubtful = any(label & _SUSPECT_WORDS for label in signals)
        element.is_unseen = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if tag in _BLOCK_TAGS:
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            element = self._top
            if element.block is element and not element.is_unseen:
                self.end_block()
            self._top = element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._top.is_unseen:
            self._pieces.append(data)
            if self._top.in_link and not data.isspace():
                self._link_sizes.append(len(data.strip()))


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (parents first) and the visible text blocks in document order."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections and character references with thousands of digits.
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    for element in builder.elements[1:]:
        element.parent = element.parent.block
    return builder.elements, builder.blocks
