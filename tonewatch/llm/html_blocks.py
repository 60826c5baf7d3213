"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in content extraction.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot th thead "
    "tr ul".split()
)
ARTICLE_TAGS = {"article", "main"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas dialog iframe menu noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "footer", "nav"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role. Non-content words mark text unrelated to the article. Layout
# words mark a layout component or a wrapper around one. Qualifiers do not change a name's meaning.
_NON_CONTENT_WORDS = set(
    "ad ads advert advertisement adverts comment comments consent cookie cookies discussion disqus "
    "newsletter promo related replies reply responses sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = set(
    "alert banner breadcrumb breadcrumbs complementary contentinfo dialog footer masthead menu "
    "modal nav navbar navigation notice pagination popup share sidebar social toolbar "
    "widget".split()
)
_QUALIFIERS = set(
    "area articles bar block bottom box button buttons container content inline label left link "
    "links list main page post posts reader right section site slot stories text top user wrap "
    "wrapper".split()
)

# Score multipliers for paths under elements with non-content and layout keywords respectively.
FOREIGN, LAYOUT = 0.001, 0.2

_LAYOUT_CLASS = re.compile(r"(?:has|with|no|category|tag)[-_]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Path:
    """A sequence of block elements from the root. Equal paths within a page share one instance.

    ``hint`` is the content weight inferred from the last element's name, and ``article`` is the
    nearest path that ends in an article or main element.
    """

    def __init__(self, parent: "Path | None", tag: str, hint: float):
        self.parent = parent
        self.tag = tag
        self.hint = hint
        self.children = {}
        self.article = self if tag in ARTICLE_TAGS else parent and parent.article
        # Headings, paragraphs, lists and sections belong to their enclosing container.
        is_nested = tag in PROSE_TAGS or (tag == "section" and parent.container.parent)
        self.container = parent.container if is_nested and hint == 1 else self


class Block(NamedTuple):
    """A text block. ``unlinked`` is ``text`` without anchor text; ``links`` is the link count."""

    path: Path
    text: str
    unlinked: str
    links: int


def parse_blocks(html: str) -> tuple[list[Path], list[Block]]:
    """Return a page's paths (parents first) and its text blocks in document order.

    Only elements that HTML semantics define as non-content are excluded, such as scripts, hidden
    elements, nav and footer.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    root, *elements = parser.elements
    paths = {root: Path(None, "", 1.0)}
    for element in elements:
        # Containers without a class or id often differ only in their first child's tag.
        signature = () if element.tag in PROSE_TAGS else (element.name, element.first)
        parent = paths[element.parent]
        child_key = (element.tag, element.hint, *signature)
        if child_key not in parent.children:
            parent.children[child_key] = Path(parent, element.tag, element.hint)
        paths[element] = parent.children[child_key]
    blocks = [Block(paths[element], *rest) for element, *rest in parser.blocks]
    return list(dict.fromkeys(paths.values())), blocks


class _Element:
    def __init__(self, parent: "_Element | None", tag: str, attrs: dict):
        self.parent = parent
        self.tag = tag
        self.first = None
        self.name = attrs.get("class") or attrs.get("id")
        self.in_article = tag in ARTICLE_TAGS or bool(parent and parent.in_article)
        self.hint = _content_weight(tag, attrs, self.in_article)
        self.shown = self.hint > 0 and (parent is None or parent.shown)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [_Element(None, "", {})]
        self.blocks = []
        self._open = [("", self.elements[0])]
        self._open_tags = Counter()
        self._text = []
        self._unlinked = []
        self._links = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attrs_by_name = dict(attrs)
        if tag == "a" and "href" in attrs_by_name:
            self._in_link, self._links = True, self._links + 1
        if tag in ("html", "head", "body") or tag in _VOID_TAGS:
            self.handle_data("" if tag in _INLINE_TAGS else " ")
            return
        if (
            tag in _INLINE_TAGS
            and _content_weight(tag, attrs_by_name, in_article=True) == 1
        ):
            if self._open[-1][0] == tag:
                self._push(tag, self._open[-1][1])
            return
        self._end_block()
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        parent = self._open[-1][1]
        self.elements.append(element := _Element(parent, tag, attrs_by_name))
        if element.shown:
            parent.first = parent.first or tag
        self._push(tag, element)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if not self._in_link:
            self._unlinked.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class raises if malformed."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if self.rawdata.startswith("<") and self.rawdata[1:2].strip():
            self.rawdata = ""
        super().close()
        self._end_block()

    def _push(self, tag: str, element: _Element) -> None:
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        element = self._open[-1][1]
        if element.shown and (text := " ".join("".join(self._text).split())):
            non_link_text = text
            if len(self._unlinked) < len(self._text):
                non_link_text = " ".join("".join(self._unlinked).split())
            self.blocks.append((element, text, non_link_text, self._links))
        self._text, self._unlinked, self._links = [], [], int(self._in_link)


def _content_weight(tag: str, attrs: dict, in_article: bool) -> float:
    """Return 0 for hidden or non-content tags, else a weight based on tag, class, id and role."""
    if (
        tag in _NON_TEXT_TAGS
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and not in_article)
    ):
        return 0.0
    if "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style") or ""):
        return 0.0
    weight = LAYOUT if tag == "form" else 1.0
    for name in " ".join(filter(None, map(attrs.get, ("class", "id", "role")))).split():
        words = {word.lower() for word in _NAME_PART.findall(name)}
        if _LAYOUT_CLASS.match(name) or _is_topic_name(tag, words):
            continue
        if words & _NON_CONTENT_WORDS:
            return FOREIGN
        if words & _LAYOUT_WORDS or ("header" in words and not in_article):
            weight = LAYOUT
    return weight


def _is_topic_name(tag: str, words: set[str]) -> bool:
    """Check if a text element is named after its topic, as in 'related-work' or 'share-price'."""
    is_text_element = tag in _INLINE_TAGS or tag in PROSE_TAGS or tag == "section"
    topic_words = words - _NON_CONTENT_WORDS - _LAYOUT_WORDS - _QUALIFIERS
    return is_text_element and bool(topic_words or words == {"discussion"})
