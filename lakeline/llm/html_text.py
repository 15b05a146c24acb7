"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors,
decaying with each level. A container's score is discounted by its link density. The top-scoring
container is kept, along with the siblings that appear to belong to the same article.

Classes and ids hint at boilerplate, but a name such as "sidebar-right" can also belong to a wrapper
around the whole page. A name therefore only down-weights the text under it. If that text still
outweighs all non-boilerplate text, the element is a content wrapper and is scored normally.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeline.llm.tables import text_or_empty
from lakeline.llm.workers import map_values

# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain text, and elements that contain other blocks. Both start a new block.
PARAGRAPH_TAGS = HEADINGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form head
    header hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS

# Elements whose content is never part of an article.
SKIPPED_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object option script select
    style svg template textarea title video""".split()
)
SKIPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Class and id keywords that indicate non-content (ads, comments, popups) and page layout.
NON_CONTENT_WORDS = frozenset(
    """ad ads adv advert advertisement advertising adverts comment comments cookie cookies gdpr
    newsletter popup promo replies signup sponsor sponsored subscribe""".split()
)
LAYOUT_WORDS = frozenset(
    """aside banner breadcrumb breadcrumbs footer header masthead menu modal nav navbar navigation
    pager pagination sidebar toolbar widget""".split()
)

# These words can also be an article's topic, so they indicate boilerplate only when the rest of the
# name consists of boilerplate words or the generic words below.
AMBIGUOUS_WORDS = frozenset(
    "alert consent disclaimer discussion foot notice related reply share sharing social".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
GENERIC_WORDS = ARTICLE_WORDS | set(
    """area articles bar block bottom box buttons container icons item left links list media page
    posts right section site stories this thread tools top wrap wrapper""".split()
)
BOILERPLATE_WORDS = NON_CONTENT_WORDS | LAYOUT_WORDS | AMBIGUOUS_WORDS

# A boilerplate word concatenated with a generic word, such as "commentlist".
COMPOUND_BOILERPLATE_PATTERN = re.compile(
    f"({'|'.join(sorted(BOILERPLATE_WORDS))})(?:{'|'.join(sorted(GENERIC_WORDS))})"
)

# Modifier classes such as "has-sidebar" describe an element's context, not the element itself.
IGNORED_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|show|tag|topic|with)[-_]\S*"
)

# Maps a start tag to the open elements it implicitly closes, unless a container lies in between.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
    "a": {"a"},
}

# Open elements are indexed by tag and by these kinds, so lookups don't need to scan the stack.
BLOCK = "<block>"
CONTAINER = "<container>"
HEADING = "<heading>"
TAG_KINDS = (
    {tag: (tag, BLOCK) for tag in PARAGRAPH_TAGS}
    | {tag: (tag, BLOCK, CONTAINER) for tag in CONTAINER_TAGS}
    | {tag: (HEADING, BLOCK) for tag in HEADINGS}
)

# Fraction of a paragraph's points propagated to its parent, its grandparent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 9)
CHARS_PER_POINT = 100
ARTICLE_POINTS = 25

# Weights for text under a pure boilerplate name, under a partly boilerplate name, and inside an
# article or main landmark.
PLAIN_CREDIT = 0.1
MIXED_CREDIT = 0.5
LANDMARK_CREDIT = 10

# Fraction of the best score a sibling needs to be kept, and link density above which text is a menu.
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node, with statistics aggregated from its descendant blocks."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    # Nearest ancestor container, or None if reaching it would cross a boilerplate boundary.
    container: "Element | None" = None
    is_skipped: bool = False
    # Whether the element is boilerplate, and whether it or any ancestor is.
    is_furniture: bool = False
    in_furniture: bool = False
    is_article: bool = False
    is_landmark: bool = False
    in_landmark: bool = False
    in_link: bool = False
    # Whether the element is, or is inside, inline boilerplate opened within the current block.
    in_inset: bool = False
    # Boilerplate only: the weight of its text, and the resulting weighted text length.
    credit: float = 1.0
    claim: float = 0.0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def is_container(self) -> bool:
        return self.tag in CONTAINER_TAGS or self.parent is None

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        points = self.points + ARTICLE_POINTS * self.is_article
        return points * (1 - self.link_density)


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, and the block element that contains it."""

    holder: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    is_inset: bool = True
    text: str = ""


class PageParser(HTMLParser):
    """Parses a page into text blocks, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("document")]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[Block] = []
        self._block: Block | None = None

    def blocks_of(self, html: str) -> list[Block]:
        """Return the blocks that have text other than inline boilerplate, in document order."""
        self.feed(html)
        self.close()
        for block in self._blocks:
            block.text = " ".join("".join(block.parts).split())
        return [block for block in self._blocks if block.text and not block.is_inset]

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCK_TAGS:
            self._end_nearest(("p", HEADING))
            self._end_block()
        if tag in IMPLIED_END_TAGS:
            self._end_nearest(IMPLIED_END_TAGS[tag])
        if tag not in VOID_TAGS:
            for kind in TAG_KINDS.get(tag, (tag,)):
                self._depths[kind].append(len(self._open))
            self.elements.append(_build_element(tag, dict(attrs), self._open[-1]))
            self._open.append(self.elements[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in BLOCK_TAGS:
            self._end_block()
        depth = self._innermost(HEADING if tag in HEADINGS else tag)
        closes_containers = tag in CONTAINER_TAGS or tag in SKIPPED_TAGS
        if depth and (closes_containers or depth > self._innermost(CONTAINER)):
            self._end_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_skipped or (self._block is None and data.isspace()):
            return
        if self._block is None:
            self._block = Block(self._open[self._innermost(BLOCK)])
            self._blocks.append(self._block)
        self._block.parts.append(data)
        self._block.is_inset &= element.in_inset or data.isspace()
        if element.in_link:
            self._block.link_chars += len(" ".join(data.split()))

    def _end_block(self) -> None:
        if not self._open[-1].is_skipped:
            self._block = None

    def _end_nearest(self, kinds: Iterable[str]) -> None:
        while (depth := max(map(self._innermost, kinds))) and depth >= self._innermost(
            CONTAINER
        ):
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            for kind in TAG_KINDS.get(tag, (tag,)):
                self._depths[kind].pop()

    def _innermost(self, kind: str) -> int:
        """Return the depth of the innermost open element of ``kind``, or 0 (the root) if none."""
        depths = self._depths.get(kind)
        return depths[-1] if depths else 0


def main_text(html: str) -> str:
    """Return the page's article text, one block per line, separated by blank lines."""
    parser = PageParser()
    blocks = parser.blocks_of(html)
    elements = parser.elements
    best = find_best_container(blocks, elements)
    if best is None or (best.link_density > MAX_LINK_DENSITY and not best.is_article):
        return ""
    content_roots = _include_siblings(_find_enclosing_article(best), blocks, elements)
    content = _find_content_elements(content_roots, elements)
    return "\n\n".join(block.text for block in blocks if block.holder in content)


def find_best_container(blocks: list[Block], elements: list[Element]) -> Element | None:
    """Score the page and return the top container. Ties go to the container scored first."""
    _unmark_content_wrappers(blocks, elements)
    _compute_text_lengths(blocks, elements)
    candidates = (
        element for element in _score_containers(blocks) if not element.in_furniture
    )
    return max(candidates, key=attrgetter("score"), default=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with the main text extracted from ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed; the article's own headings are kept. A null page, or one without an article, yields an
    empty string. If containers tie on score, the one whose text starts first is chosen. There is no
    limit on page length or nesting depth. Rows are processed independently, including duplicates,
    and other columns are unchanged. Empty input returns no rows.
    """
    extract_udf = map_values(pages.sparkSession, _extract_text_batch, "string")
    return pages.withColumn("text", extract_udf(text_or_empty("html")))


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())


def _build_element(tag: str, attributes: dict, parent: Element) -> Element:
    element = Element(tag, parent, attributes.get("class") or "")
    role = attributes.get("role")
    style = (attributes.get("style") or "").replace(" ", "")
    has_article_name, element.credit = _classify_element(
        tag, element.classes, attributes.get("id") or ""
    )
    if tag in ("html", "body", "main") or role == "main":
        element.credit = 1.0

    element.is_furniture = element.credit < 1
    element.is_landmark = tag in ("article", "main") or role == "main"
    element.is_article = element.is_landmark or has_article_name
    element.in_landmark = element.is_landmark or (
        parent.in_landmark and not element.is_furniture
    )
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.in_inset = tag not in BLOCK_TAGS and (
        parent.in_inset or element.is_furniture
    )
    element.is_skipped = (
        parent.is_skipped
        or tag in SKIPPED_TAGS
        or role in SKIPPED_ROLES
        or "hidden" in attributes
        or "display:none" in style
    )
    return element


@lru_cache(maxsize=4096)
def _classify_element(tag: str, classes: str, anchor: str) -> tuple[bool, float]:
    """Return whether an element's class or id suggests an article, and the weight of its text."""
    weight = {"form": MIXED_CREDIT, "header": 0.0}.get(tag, 1.0)
    has_article_name = is_non_content = False
    for name in IGNORED_CLASS_PATTERN.sub("", f"{classes} {anchor}").split():
        tokens = (word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name))
        words = {
            (
                compound[1]
                if (compound := COMPOUND_BOILERPLATE_PATTERN.fullmatch(w))
                else w
            )
            for w in tokens
        }
        only_known_words = not words - BOILERPLATE_WORDS - GENERIC_WORDS
        is_unambiguous = not BOILERPLATE_WORDS.isdisjoint(words - AMBIGUOUS_WORDS)
        # The id of a heading or section is usually derived from its title.
        is_title = name == anchor and (tag in HEADINGS or tag == "section")
        if words.isdisjoint(BOILERPLATE_WORDS) or (
            is_title and not (only_known_words and is_unambiguous)
        ):
            has_article_name |= not words.isdisjoint(ARTICLE_WORDS)
        elif only_known_words:
            weight = min(weight, PLAIN_CREDIT)
            is_non_content |= words.isdisjoint(LAYOUT_WORDS) or not words.isdisjoint(
                NON_CONTENT_WORDS
            )
        elif is_unambiguous:
            weight = min(weight, MIXED_CREDIT)
    return has_article_name, 0.0 if is_non_content and not has_article_name else weight


def _unmark_content_wrappers(blocks: list[Block], elements: list[Element]) -> None:
    """Unmark boilerplate that wraps ``main`` or whose text outweighs all non-boilerplate text."""
    main_ancestors = set()
    for element in reversed(elements):
        if element.tag == "main" or element in main_ancestors:
            element.is_furniture, element.credit = False, 1.0
            main_ancestors.add(element.parent)

    # A region is the document or a boilerplate element, excluding any nested boilerplate.
    region_by_element = {}
    subregions = defaultdict(list)
    text_weights = defaultdict(float)
    for element in elements:
        region_by_element[element] = (
            element if element.is_furniture else region_by_element.get(element.parent)
        )
        if element.is_furniture:
            subregions[region_by_element[element.parent]].append(element)
    for block in blocks:
        if block.holder.tag not in HEADINGS:
            weight = LANDMARK_CREDIT if block.holder.in_landmark else 1
            text_weights[region_by_element[block.holder]] += weight * max(
                len(block.text) - block.link_chars, 0
            )
    for element in reversed(elements):
        if element.is_furniture:
            max_subregion_weight = max(
                (subregion.claim for subregion in subregions[element]), default=0
            )
            element.claim = element.credit * (
                text_weights[element] + max_subregion_weight
            )

    region, content_weight = None, text_weights[None]
    while subregions[region]:
        region = max(subregions[region], key=attrgetter("claim"))
        if region.claim <= content_weight:
            break
        region.is_furniture = False
        content_weight += text_weights[region]


def _compute_text_lengths(blocks: list[Block], elements: list[Element]) -> None:
    """Link elements to their containers and sum text lengths bottom-up, stopping at boilerplate."""
    for element in elements[1:]:
        parent = element.parent
        element.in_furniture = element.is_furniture or parent.in_furniture
        if not element.is_furniture:
            element.container = parent if parent.is_container else parent.container
    for block in blocks:
        block.holder.chars += len(block.text)
        block.holder.link_chars += block.link_chars
    for element in reversed(elements):
        if element.parent and not element.is_furniture:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _score_containers(blocks: list[Block]) -> list[Element]:
    """Add each block's points to its enclosing containers, and return the scored containers."""
    candidates = {}
    for block in blocks:
        points = 1 + block.text.count(",") + len(block.text) / CHARS_PER_POINT
        points *= 1 - min(block.link_chars / len(block.text), 1)
        element = block.holder if block.holder.is_container else block.holder.container
        for weight in ANCESTOR_WEIGHTS:
            if element is None:
                break
            element.points += weight * points
            candidates[element] = None
            element = element.container
    return list(candidates)


def _find_enclosing_article(best: Element) -> Element:
    """Return the nearest ``article`` or ``main`` enclosing ``best``, else its outermost wrapper."""
    for element in best.lineage():
        if element.is_landmark:
            return element
        if element.is_furniture:
            break
    while best.parent and best.parent.chars == best.chars and not best.is_furniture:
        best = best.parent
    return best


def _include_siblings(
    best: Element, blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return ``best`` together with its siblings that belong to the article."""
    if best.parent is None:
        return {best}
    enclosing_sibling = {}
    for element in elements:
        is_sibling = element.parent is best.parent
        enclosing_sibling[element] = (
            element if is_sibling else enclosing_sibling.get(element.parent)
        )
    siblings = [child for block in blocks if (child := enclosing_sibling[block.holder])]
    preceding_siblings = set(siblings[: siblings.index(best)])
    min_score = SIBLING_SCORE_RATIO * max(best.score, best.points)

    def belongs_to_article(sibling: Element) -> bool:
        if sibling.is_furniture or sibling.link_density > MAX_LINK_DENSITY / 2:
            return False
        if sibling.tag == best.tag and sibling.classes == best.classes != "":
            return True
        if best.is_landmark:
            return False
        if sibling.tag in HEADINGS:
            return sibling in preceding_siblings
        return (
            sibling.tag == "p"
            or sibling.points * (1 - sibling.link_density) >= min_score
        )

    return {best, *filter(belongs_to_article, siblings)}


def _find_content_elements(
    content_roots: set[Element], elements: list[Element]
) -> set[Element]:
    """Return ``content_roots`` and their descendants, excluding nested boilerplate and link lists.

    Headings inside a header are kept.
    """
    text_scope = set(content_roots)
    heading_scope = set(content_roots)
    for element in elements:
        if element.parent not in heading_scope:
            continue
        is_group = element.tag in CONTAINER_TAGS and element.tag not in (
            "td",
            "th",
            "tr",
        )
        is_menu = is_group and element.link_density > MAX_LINK_DENSITY
        if not (element.is_furniture or is_menu) or _is_header(element):
            heading_scope.add(element)
            if element.parent in text_scope and not element.is_furniture:
                text_scope.add(element)
    return text_scope | {
        element for element in heading_scope if element.tag in HEADINGS
    }


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.classes.lower()
