"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph gets points for its length and comma count, which propagate to its ancestors with a
decaying weight. A container's score is its points discounted by its link density. Tags, classes and
ids apply a bounded bonus or penalty. The top-scoring container is kept along with siblings that
look like a continuation of it, and any boilerplate inside them is removed. Each page is scored
within its input partition, so there is no shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.columns import valid_utf8_column, with_struct_fields
from cohortlake.llm.page_tree import PARAGRAPH_TAGS, Block, Element, parse_page

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_SENTENCE_CHARS = 25
_CONTENT_LABEL_BONUS = 25
_DECLARED_BONUS, _SUBSTANTIAL_BONUS = 10, 40
_MIN_CONTENT_CHARS = 250
# Scores inside boilerplate saturate at the ceiling, reaching half of it at the halfway raw score.
_FURNITURE_CEILING, _FURNITURE_HALFWAY = 3, 10
_SUSPECT_SCORE_FACTOR = 0.5
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.6

# Words in a class or id that indicate main content.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Containers that are part of the body text and never a layout region.
_PROSE_CONTAINER_TAGS = frozenset(
    "ul ol dl blockquote figure details table thead tbody tfoot tr".split()
)


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _is_marked_as_content(element: Element) -> bool:
    """Return whether the element's semantic tag marks it as main content."""
    return element.tag in ("article", "main")


def _is_menu(element: Element) -> bool:
    is_link_list = (
        element.tag not in PARAGRAPH_TAGS
        and not _is_marked_as_content(element)
        and element.links > 1
    )
    return is_link_list and _link_density(element) > _MENU_LINK_DENSITY


def _is_likely_boilerplate(element: Element) -> bool:
    """Return True for known boilerplate, menus, and suspected boilerplate that is link-heavy or short."""
    if element.is_furniture or _is_menu(element):
        return True
    is_passage = (
        element.tag == "section" or element.is_headed or element.tag in PARAGRAPH_TAGS
    )
    is_short_fragment = not is_passage and element.chars < _MIN_CONTENT_CHARS
    return element.is_doubtful and (
        is_short_fragment or _link_density(element) > _PROSE_LINK_DENSITY
    )


def _score(element: Element) -> float:
    points = element.points
    if _is_marked_as_content(element):
        points += (
            _SUBSTANTIAL_BONUS
            if element.chars >= _MIN_CONTENT_CHARS
            else _DECLARED_BONUS
        )
    elif element.names & _CONTENT_WORDS:
        points += min(_CONTENT_LABEL_BONUS, 2 * points)
    return (
        points
        * (1 - _link_density(element))
        * (_SUSPECT_SCORE_FACTOR if element.is_doubtful else 1)
    )


def _with_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _unflag_main_ancestors(elements: list[Element]) -> None:
    """Clear the boilerplate flags on ``<main>`` and its ancestors, regardless of tag, class or id."""
    ancestors = set()
    for element in reversed(elements):
        if element.tag == "main" or element in ancestors:
            element.is_furniture = element.is_doubtful = False
            ancestors.add(element.parent)


def _propagate_scores(elements: list[Element], blocks: list[Block]) -> None:
    """Propagate points and text statistics to ancestors, stopping at boilerplate elements."""
    for block in blocks:
        element = block.element
        num_chars = len(block.text)
        element.chars += num_chars
        element.link_chars += block.link_chars
        element.links += block.links
        num_commas = sum(map(block.text.count, ",，、،"))
        points = (
            min(num_chars / _MIN_SENTENCE_CHARS, 1)
            + min(num_chars / 100, 3)
            + num_commas
        )
        is_paragraph = element.tag in PARAGRAPH_TAGS and not element.is_furniture
        ancestor = element.parent if is_paragraph else element
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += points * weight
                ancestor = None if ancestor.is_furniture else ancestor.parent
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links


def _find_best_container(elements: list[Element]) -> Element | None:
    """Return the top-scoring element, expanded past wrappers or to an article with a similar score."""
    boilerplate = _with_descendants(
        elements, {node for node in elements if node.is_furniture}
    )
    scores = {}
    for element in elements:
        score = _score(element)
        if element not in boilerplate and element.chars:
            scores[element] = score
        elif element.chars >= _MIN_CONTENT_CHARS:
            scores[element] = _FURNITURE_CEILING * score / (score + _FURNITURE_HALFWAY)
    best = ancestor = max(scores, key=scores.get, default=None)
    while ancestor and not _is_marked_as_content(ancestor):
        ancestor = ancestor.parent
    if ancestor and scores.get(ancestor, 0) >= _SIBLING_SCORE_RATIO * scores[best]:
        if (
            ancestor.tag == "article"
            or ancestor.chars - best.chars < _MIN_CONTENT_CHARS
        ):
            return ancestor
    while (
        best and best.parent and not (_is_marked_as_content(best) or best.is_furniture)
    ):
        if (
            best.tag not in _PROSE_CONTAINER_TAGS | PARAGRAPH_TAGS
            and best.parent.chars > best.chars
        ):
            break
        best.is_doubtful, best = False, best.parent
    return best


def _is_content_sibling(sibling: Element, best: Element) -> bool:
    has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    score = sibling.points * (1 - _link_density(sibling))
    threshold = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * best.points)
    is_strong_candidate = score >= threshold and not sibling.is_doubtful
    if _is_marked_as_content(best):
        return has_same_markup and sibling.points >= _SIBLING_SCORE_RATIO * best.points
    is_continuation = (
        has_same_markup and (best.classes or best.tag == "section")
    ) or sibling.tag in PARAGRAPH_TAGS
    return is_strong_candidate or (
        bool(is_continuation) and _link_density(sibling) < _PROSE_LINK_DENSITY
    )


def extract_main_text(html: str) -> str:
    """Return the main text of a page, one block per line in document order."""
    elements, blocks = parse_page(html)
    _unflag_main_ancestors(elements)
    _propagate_scores(elements, blocks)
    if (best := _find_best_container(elements)) is None:
        return ""
    siblings = (
        node
        for node in elements
        if node.parent is best.parent and _is_content_sibling(node, best)
    )
    content_elements = _with_descendants(elements, {best, *siblings})
    best.is_furniture = best.is_doubtful = False
    content_elements -= _with_descendants(
        elements, set(filter(_is_likely_boilerplate, content_elements))
    )
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def extract_articles(pages_df: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and
    user comments. Character references are decoded, whitespace within a block is collapsed to a
    single space, and blocks are joined with newlines.

    Null, empty and boilerplate-only pages produce an empty string. Pages of any length and depth
    are parsed in full, and malformed HTML is repaired. Score ties go to the first container.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    Existing ``text`` and ``n_chars`` columns are overwritten; all other columns are unchanged.
    """

    @F.arrow_udf("text STRING, n_chars LONG")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = [extract_main_text(html.as_py()) for html in html_batch]
        fields = pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())
        return pa.StructArray.from_arrays(fields, ["text", "n_chars"])

    return with_struct_fields(pages_df, extract(valid_utf8_column(html_col)))
