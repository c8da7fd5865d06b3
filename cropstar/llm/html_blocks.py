"""Single-pass extraction of text blocks from HTML, tolerant of malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from cropstar.llm.page_layout import Element, Layout, Mark

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe".split()
}
_INVISIBLE_TAGS = set(
    "noscript template svg select button object video audio canvas".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("nav aside header footer menu dialog".split())
_IMPLICITLY_CLOSED_TAGS = set("li dt dd td th tr".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | set(
        "address article blockquote body br caption center details div dl fieldset figcaption figure form hgroup hr html "
        "legend main ol p pre section summary table tbody tfoot thead ul".split()
    )
)
# Tokens in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_STORY_NAMES = set("article entry post story".split())
_ARTICLE_NAMES = _STORY_NAMES | {"content", "main"}
# A class containing one of these tokens describes a layout or a topic, as in "has-sidebar" and "tag-cookies".
_QUALIFIERS = set("has with without no tag category".split())
# Headings of comment and related-content sections, in English, German, French and Spanish.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


class Block(NamedTuple):
    """A run of text between two block-level tags.

    ``furniture`` flags boilerplate such as menus, ads, forms and comments. ``inside`` and ``outside`` give the
    block's position relative to the page's article (see ``Layout``); both are false if no article is detected.
    """

    text: str
    words: int
    link_density: float
    heading: bool
    furniture: bool
    inside: bool
    outside: bool


BLOCK_TYPE = (
    "struct<text string, words int, link_density double, heading boolean, furniture boolean, inside boolean, "
    "outside boolean>"
)


class _OpenElement(NamedTuple):
    """An open element: its index, the index of its nearest block (possibly itself), and the state its text inherits."""

    number: int = 0
    block: int = 0
    invisible: bool = False
    link: bool = False
    mark: Mark = Mark.NONE


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    tokens = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        tokens |= set() if words & _QUALIFIERS else words
    return tokens


def _classify_element(
    tag: str, attributes: dict[str, str], parent_mark: Mark
) -> tuple[bool, Mark]:
    """Return an element's boilerplate flag and article mark. An article's own header is not boilerplate."""
    tokens = (
        _extract_name_tokens(attributes)
        if attributes and tag not in ("html", "body", "main")
        else set()
    )
    boilerplate_hints = tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    if parent_mark >= Mark.MAIN or tokens & _STORY_NAMES:
        boilerplate_hints.discard("header")
    if tag == "main" or attributes.get("role") == "main":
        return False, Mark.MAIN
    has_article_name = tag in ("div", "section", "td") and tokens & _ARTICLE_NAMES
    return bool(boilerplate_hints), (
        Mark.ARTICLE
        if tag == "article"
        else Mark.NAMED if has_article_name else Mark.NONE
    )


class _HtmlFlattener:
    """Collects a page's elements, their non-link word counts, and the runs of visible text between block tags."""

    def __init__(self):
        self.runs: list[list[tuple[str, _OpenElement]]] = [[]]
        self.elements, self.words = [Element()], [0]
        self._open = [_OpenElement()]
        self._open_tags = Counter()
        # Maps each element with an active trailing-section heading (e.g. "3 comments") to that heading's tag.
        self._afterwords: dict[int, str] = {}

    def text(self, raw: str) -> None:
        element = self._open[-1]
        if not raw or element.invisible:
            return
        text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self.runs[-1].append((text, element))
        self.words[element.number] += 0 if element.link else len(text.split())

    def tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self.runs[-1]:
            self._end_run()
        block = self.elements[self._open[-1].block].tag
        if is_closing or tag == "a":
            self._close(tag)
        elif (
            tag in _BLOCK_TAGS
            and tag != "br"
            and (block == "p" or block == tag and tag in _IMPLICITLY_CLOSED_TAGS)
        ):
            self._close(block)
        if not (
            is_closing
            or tag in _VOID_TAGS
            or tag in _INVISIBLE_TAGS
            and attributes.endswith("/")
        ):
            self._start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes)
                },
            )

    def _end_run(self) -> None:
        block_idx = self._open[-1].block
        block = self.elements[block_idx]
        if (
            block.tag in _HEADING_TAGS
            and not block.in_headline
            and _TRAILING_SECTION_PATTERN.fullmatch(_join_text_run(self.runs[-1]))
        ):
            self.elements[block_idx] = block._replace(furniture=True)
            self._afterwords.setdefault(block.parent, block.tag)
        self.runs.append([])

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element_idx = len(self.elements)
        if tag in _HEADING_TAGS and tag <= self._afterwords.get(parent.number, ""):
            del self._afterwords[parent.number]
        is_boilerplate, mark = _classify_element(tag, attributes, parent.mark)
        is_boilerplate |= parent.number in self._afterwords
        in_headline = (
            tag == "h1"
            or tag not in _BLOCK_TAGS
            and self.elements[parent.number].in_headline
        )
        self.elements.append(
            Element(tag, parent.number, is_boilerplate, mark, in_headline)
        )
        self.words.append(0)

        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style", ""))
        )
        open_element = _OpenElement(
            element_idx,
            block=element_idx if tag in _BLOCK_TAGS else parent.block,
            invisible=parent.invisible or is_hidden or tag in _INVISIBLE_TAGS,
            link=parent.link or tag == "a" and "href" in attributes,
            mark=max(parent.mark, mark),
        )
        self._open.append(open_element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self.elements[self._open.pop().number].tag] -= 1


def _join_text_run(run: list[tuple[str, _OpenElement]]) -> str:
    return " ".join("".join(text for text, _ in run).split())


def _link_density(run: list[tuple[str, _OpenElement]]) -> float:
    """Return the fraction of words inside links. Menu separators such as pipes and arrows do not count as words."""

    def count_words(text: str) -> int:
        return sum(any(map(str.isalnum, word)) for word in text.split())

    links = [text for text, element in run if element.link and text.strip()]
    return (
        min(
            1.0,
            max(1, sum(map(count_words, links)))
            / max(1, count_words(_join_text_run(run))),
        )
        if links
        else 0.0
    )


def _flatten_html(html: str) -> _HtmlFlattener:
    page, pos = _HtmlFlattener(), 0
    while match := _MARKUP.search(html, pos):
        page.text(html[pos : match.start()])
        pos = match.end()
        is_closing = bool(match[1])
        tag = (match[2] or "").lower()
        if tag in _RAW_TEXT_ENDS:
            pos = (
                pos
                if is_closing or match[3].endswith("/")
                else _RAW_TEXT_ENDS[tag].search(html, pos).end()
            )
        elif tag:
            page.tag(tag, is_closing, match[3])
    page.text(html[pos:])
    return page


def text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    page, blocks = _flatten_html(html), []
    layout = Layout(page.elements, page.words)
    for run in page.runs:
        # Remove inline boilerplate, such as an ad or share button, from the surrounding text.
        if any(
            text.strip() and not layout.furniture[element.number]
            for text, element in run
        ):
            run = [
                (text, element)
                for text, element in run
                if not layout.furniture[element.number]
            ]
        if block_text := _join_text_run(run):
            first_element = next(element for text, element in run if text.strip())
            block = Block(
                block_text,
                words=block_text.count(" ") + 1,
                link_density=_link_density(run),
                heading=page.elements[first_element.block].tag in _HEADING_TAGS,
                furniture=layout.furniture[first_element.number]
                or layout.in_form[first_element.number],
                inside=layout.inside[first_element.number],
                outside=layout.has_article and not layout.inside[first_element.number],
            )
            blocks.append(block)
    return blocks
