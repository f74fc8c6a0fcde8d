"""Main content extraction from web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM based content extraction via text density" (2011).
Density alone cannot distinguish long notices or user comments from article text, so elements whose
markup identifies them as boilerplate are removed before it is computed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.frames import with_text_udf_columns


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tag categories.
_DOCUMENT_TAGS = _word_set("html head body")
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_PARAGRAPH_TAGS = _word_set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary table tbody tfoot th thead tr ul"
)
_CONTAINER_TAGS = _word_set("article center details div fieldset form main section td")
_BOILERPLATE_TAGS = _word_set("aside dialog footer header menu nav")
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"br", "hr"}
_NON_TEXT_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
}
# Keywords in a class, id or role that indicate page layout or secondary content such as comments.
_LAYOUT_KEYWORDS = _word_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo share sidebar social sponsor sponsored "
    "subscribe toolbar widget"
)
_SECONDARY_CONTENT_KEYWORDS = _word_set(
    "comment comments discussion recommended related replies reply"
)

# Every alternative matches unterminated markup to the end of input, so scanning takes linear time.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        (?P<code>script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=code)\b[^>]*+>?|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{20,};?")
_MIN_SECONDARY_PART_RATIO = 0.25
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``: the article without menus, notices, adverts, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with line feeds in document order. Handles malformed, truncated and arbitrarily nested markup.
    Null or empty pages, and pages without an article, produce an empty string. Each row is
    processed independently.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in batch.to_pylist()]]

    return with_text_udf_columns(pages, html_col, "text string", extract_batch)


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _ParsedPage(html)
    elements = _drop_declared_boilerplate(page.elements)
    _compute_densities(elements)
    content_elements = _select_main_content(elements)
    blocks = groupby(
        (run for run in page.runs if run.element in content_elements),
        lambda run: run.block,
    )
    lines = (" ".join("".join(run.text for run in runs).split()) for _, runs in blocks)
    return "\n".join(filter(None, lines))


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM node. All counts except ``own_chars`` include its descendants."""

    tag: str
    parent: "_Element | None" = None
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    in_link: bool = False
    in_paragraph: bool = False
    in_article: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    paragraph_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _TextRun(NamedTuple):
    text: str
    element: _Element
    block: int


class _ParsedPage:
    """A page parsed into text runs and elements (in pre-order, starting with the body).

    Scripts, styles, comments, declarations and unterminated markup are skipped.
    """

    def __init__(self, html: str) -> None:
        self.elements = [_Element("body")]
        self.runs: list[_TextRun] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block = 0
        parts = iter(_MARKUP_RE.split(html))
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(
            *[parts] * (_MARKUP_RE.groups + 1), strict=True
        ):
            if tag:
                tag = tag.lower()
                if not slash:
                    self._start(tag, attributes)
                if slash or attributes[-2:] in _SELF_CLOSING_SUFFIXES:
                    self._end(tag)
            if text:
                self._add_text(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._block += 1
            if tag != "br" and self._depths["p"]:
                self._end_implied(["p"], ["button", "noscript", "object", "template"])
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        element = _Element(
            tag,
            parent,
            is_hidden=parent.is_hidden or tag in _NON_TEXT_TAGS,
            in_link=parent.in_link,
            in_paragraph=parent.in_paragraph or tag in _PARAGRAPH_TAGS,
            in_article=parent.in_article or tag in ("article", "main"),
        )
        if attributes:
            attr_pairs = _ATTRIBUTE_RE.findall(attributes)
            attrs = {name.lower(): value.strip("\"'") for name, value in attr_pairs}
            element.names = _extract_name_tokens(attrs)
            element.is_hidden |= _is_hidden(attrs)
            element.in_link |= tag == "a" and "href" in attrs
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        if depths := self._depths[tag]:
            self._close_from(depths[-1])

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF_RE.sub("�", text))
            element.own_chars += len(text.strip())
            self.runs.append(_TextRun(text, element, self._block))

    def _end_implied(self, tags: Collection[str], scope_tags: Collection[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Collection[str]) -> int:
        return max([0, *[depths[-1] for tag in tags if (depths := self._depths[tag])]])


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        [attributes[name] for name in ("class", "id", "role") if name in attributes]
    )
    return frozenset(map(str.lower, _NAME_TOKEN_RE.findall(names)) if names else ())


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
    )


def _drop_declared_boilerplate(elements: list[_Element]) -> list[_Element]:
    """Drop subtrees whose tag, class, id or role marks them as boilerplate.

    A form or a ``<div class="with-sidebar">`` may wrap the whole page. Such a wrapper is kept if it
    contains ``<main>``, or most of the text together with an ``<h1>`` or ``<article>``.
    """
    body = elements[0]
    subtree_chars = {element: element.own_chars for element in elements}
    subtree_tags = {
        element: {element.tag} & {"article", "h1", "main"} for element in elements
    }
    for element in reversed(elements[1:]):
        subtree_chars[element.parent] += subtree_chars[element]
        subtree_tags[element.parent] |= subtree_tags[element]

    def is_boilerplate(element: _Element) -> bool:
        content_tags = subtree_tags[element]
        has_most_text = 2 * subtree_chars[element] > subtree_chars[body]
        if "main" in content_tags or (
            "h1" in content_tags and element.in_article and element.tag != "aside"
        ):
            return False
        if element.tag in _BOILERPLATE_TAGS:
            return True
        if element.names & _SECONDARY_CONTENT_KEYWORDS:
            return not (has_most_text and "h1" in content_tags)
        is_layout = element.tag == "form" or bool(element.names & _LAYOUT_KEYWORDS)
        return is_layout and not (has_most_text and content_tags)

    retained = {body: None}
    for element in elements[1:]:
        if (
            element.parent in retained
            and not element.is_hidden
            and not is_boilerplate(element)
        ):
            retained[element] = None
    return list(retained)


def composite_density(
    n_chars: int, n_tags: int, n_link_chars: int, n_links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by the proportion of link text and link tags."""
    if not n_chars:
        return 0.0
    n_tags = max(n_tags, 1)
    link_weight = (
        n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
        + page_link_ratio * n_chars
    )
    inverse_link_ratio = n_chars / max(n_link_chars, 1) * n_tags / max(n_links, 1)
    return (
        n_chars
        / n_tags
        * math.log(max(inverse_link_ratio, 1), math.log(link_weight + math.e))
    )


def _compute_densities(elements: list[_Element]) -> None:
    """Set each element's subtree counts, density and sum of child densities in place."""
    page_link_chars = sum(element.own_chars for element in elements if element.in_link)
    link_ratio = max(page_link_chars, 1) / max(
        sum(element.own_chars for element in elements), 1
    )
    for element in reversed(elements):
        own_link_chars = element.own_chars * element.in_link
        element.chars += element.own_chars
        element.link_chars += own_link_chars
        element.paragraph_chars += element.own_chars * element.in_paragraph
        element.density = composite_density(
            element.chars, element.tags, element.link_chars, element.links, link_ratio
        )
        # Treat the element's direct text as an additional child.
        element.density_sum += composite_density(
            element.own_chars, 0, own_link_chars, 0, link_ratio
        )
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.paragraph_chars += element.paragraph_chars
            parent.tags += element.tags + 1
            parent.links += element.links + (element.tag == "a")
            parent.density_sum += element.density


def _select_main_content(elements: list[_Element]) -> set[_Element]:
    """Select the subtree with the largest density sum, plus other parts of the same article.

    Other parts must meet a threshold: the minimum density on the path from that subtree to the
    body. Within the selected parts, link lists below the threshold are dropped. So are low-density
    divs of bare text between paragraphs, unless they are inside ``<article>`` or ``<main>``.
    """
    body = elements[0]
    containers = [
        body,
        *(element for element in elements if element.tag in _CONTAINER_TAGS),
    ]
    path = [max(reversed(containers), key=lambda element: element.density_sum)]
    while path[-1].parent:
        path.append(path[-1].parent)
    if not path[0].density_sum:
        return set()
    threshold = min(element.density for element in path)
    roots = _find_enclosing_article(path, containers) or _find_article_parts(
        path, elements, threshold
    )
    uses_paragraphs = 2 * path[0].paragraph_chars > path[0].chars
    selected = set()
    for element in elements:
        is_menu = (
            element.tag != "p"
            and element.links >= _MENU_LINKS
            and element.link_chars >= _MENU_LINK_SHARE * element.chars
        )
        is_bare_div = element.tag == "div" and not (
            element.paragraph_chars or element.in_article
        )
        is_boilerplate = element.density < threshold and (
            is_menu or (is_bare_div and uses_paragraphs)
        )
        if element in roots or (element.parent in selected and not is_boilerplate):
            selected.add(element)
    return selected


def _find_enclosing_article(
    path: list[_Element], containers: list[_Element]
) -> set[_Element]:
    """Find the ``<article>`` containing the densest subtree or, failing that, most of the text."""
    articles = [element for element in path if element.tag == "article"] or [
        element
        for element in containers
        if element.tag == "article" and 2 * element.chars > path[-1].chars
    ]
    return set(articles[:1])


def _find_article_parts(
    path: list[_Element], elements: list[_Element], threshold: float
) -> set[_Element]:
    """Find the densest subtree, other large subtrees, and the adjacent headline and paragraphs."""
    densest = path[0]
    body = path[-1]
    path_elements = set(path)
    reachable, parts = set(path), {densest}
    for element in elements:
        if element in path_elements or element.parent not in reachable:
            continue
        is_sibling = element.parent is densest.parent and element.parent is not body
        if element.tag == "h1" or (
            is_sibling and element.tag in _PARAGRAPH_TAGS and element.density
        ):
            parts.add(element)
        elif element.density >= threshold:
            reachable.add(element)
            if element.density_sum >= _MIN_SECONDARY_PART_RATIO * densest.density_sum:
                parts.add(element)
    return parts
