"""Tokenize HTML into tags and text nodes, each labelled with the page zone that contains it.

The tokenizer tolerates malformed HTML: unclosed elements, unmatched end tags and truncated pages.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from string import digits
from typing import NamedTuple

# Page zones: article content, the page's main section, content with no semantic markup, and boilerplate.
ARTICLE = "article"
MAIN = "main"
UNMARKED = "unmarked"
FURNITURE = "furniture"
WORDS, LINKED_WORDS = "#words", "#linked"

# HTML tag categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noframes",
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)

# Attributes that identify an element, the values that indicate an article, and the keywords that indicate boilerplate.
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content story-body".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class with one of these words describes a state or a topic, as in "has-sidebar".
MODIFIER_WORDS = frozenset("category has is layout no tag with without".split())
# A header with one of these words contains the article headline.
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (?P<end>/)?(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_SEPARATOR = re.compile(r"[-_]|(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


class Token(NamedTuple):
    """An HTML tag, or a decoded text node if ``name`` is ``WORDS`` or ``LINKED_WORDS``."""

    zone: str
    name: str
    text: str = ""


class _Element(NamedTuple):
    """An open element. ``buried`` is the index of the outermost enclosing article that is nested in boilerplate."""

    name: str
    zone: str
    sealed: bool = False
    buried: int | None = None


class _OpenElements:
    """The stack of open elements at the current parse position, with the zone of each.

    Elements are indexed from 1 in opening order. The element at index ``trusted`` is always treated as the article.
    """

    def __init__(self, trusted: int | None = None):
        self._stack = [_Element("", UNMARKED)]
        self._trusted, self._opened = trusted, 0
        self.count = Counter()
        self.buried_with_headline: int | None = None

    @property
    def zone(self) -> str:
        return self._stack[-1].zone

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self.close("p")
        if (
            tag == "a"
            or tag == self._stack[-1].name
            and tag in ("li", "dd", "dt", "td", "th")
        ):
            self.close(tag)
        self._opened += 1
        self._stack.append(self._element(tag, raw_attrs))
        self.count[tag] += 1
        if tag == "h1":
            self.buried_with_headline = (
                self.buried_with_headline or self._stack[-1].buried
            )

    def close(self, tag: str) -> None:
        closed_tag = None
        while self.count[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().name
            self.count[closed_tag] -= 1

    def _element(self, tag: str, raw_attrs: str) -> _Element:
        if self._opened == self._trusted:
            return _Element(tag, ARTICLE)
        parent = self._stack[-1]
        # In a code block, classes such as "comment" are only for syntax highlighting.
        ignore_attrs = (
            tag in ("html", "body")
            or tag == "span"
            and (self.count["pre"] or self.count["code"])
        )
        attrs = {} if ignore_attrs else _parse_attributes(raw_attrs)
        content_zone = _content_zone(tag, attrs)
        inherits_boilerplate = parent.sealed and tag != "main"
        if inherits_boilerplate or _is_boilerplate(tag, attrs, parent.zone):
            # An article inside boilerplate is a teaser or a comment, but some sites wrap the whole page in a form.
            nested_article_index = parent.buried or (
                self._opened if content_zone else None
            )
            return _Element(
                tag,
                FURNITURE,
                inherits_boilerplate or tag != "form",
                nested_article_index,
            )
        return _Element(
            tag,
            content_zone if content_zone and parent.zone != ARTICLE else parent.zone,
        )


def tokenize(html: str) -> list[Token]:
    """Return a page's tokens in document order, skipping comments, declarations, scripts, styles and the title.

    An unclosed menu or a wrapper such as "content-sidebar" can misclassify the article as boilerplate. If no other
    article is marked, fall back to the first such article with a headline, provided it is longer than all the text
    outside boilerplate.
    """
    elements = _OpenElements()
    tokens = list(_scan(html, elements))
    if elements.buried_with_headline and not text_size(tokens, ARTICLE):
        fallback_tokens = list(
            _scan(html, _OpenElements(trusted=elements.buried_with_headline))
        )
        if text_size(fallback_tokens, ARTICLE) > text_size(tokens, MAIN, UNMARKED):
            return fallback_tokens
    return tokens


def text_size(tokens: Iterable[Token], *zones: str) -> int:
    """Count the characters in the given zones, excluding each text node's leading and trailing whitespace."""
    return sum(len(token.text.strip()) for token in tokens if token.zone in zones)


def _scan(html: str, elements: _OpenElements) -> Iterator[Token]:
    position = 0
    while position < len(html):
        markup = _MARKUP.search(html, position)
        text = html[position : markup.start() if markup else None]
        if text:
            yield Token(
                elements.zone,
                LINKED_WORDS if elements.count["a"] else WORDS,
                _decode_entities(text),
            )
        if markup is None:
            return
        position = markup.end()
        if markup["name"] is None:
            continue
        tag = markup["name"].lower()
        if not markup["end"]:
            elements.open(tag, markup["attributes"])
        yield Token(elements.zone, tag)
        if markup["end"] or tag in VOID_TAGS or _is_self_closing(markup["attributes"]):
            elements.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncate to eight, which still exceeds every valid code point.
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _is_self_closing(raw_attrs: str) -> bool:
    return raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/"))


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _content_zone(tag: str, attrs: dict[str, str]) -> str | None:
    """Return ``ARTICLE`` or ``MAIN`` if the tag or its attributes indicate that zone, otherwise ``None``."""
    labels = (
        label
        for key in NAMING_ATTRIBUTES
        if key in attrs
        for label in attrs[key].lower().split()
    )
    if tag == "article" or not ARTICLE_NAMES.isdisjoint(labels):
        return ARTICLE
    return MAIN if tag == "main" or attrs.get("role", "").lower() == "main" else None


def _is_boilerplate(tag: str, attrs: dict[str, str], parent_zone: str) -> bool:
    words = set(_element_keywords(tag, attrs))
    site_header = (
        "header" in (tag, *words)
        and parent_zone not in (ARTICLE, MAIN)
        and words.isdisjoint(ARTICLE_WORDS)
    )
    return (
        site_header
        or tag in BOILERPLATE_TAGS
        or not words.isdisjoint(BOILERPLATE_WORDS)
        or _is_hidden(attrs)
    )


def _element_keywords(tag: str, attrs: dict[str, str]) -> Iterator[str]:
    """Yield normalized keywords from naming attribute values such as "site-nav", "mainMenu" and "sidebar2"."""
    for key in attrs.keys() & NAMING_ATTRIBUTES:
        for label in attrs[key].split():
            words = [
                word.rstrip(digits).lower() for word in _NAME_SEPARATOR.split(label)
            ]
            # A heading's id is a slug of its title, as in "related-work".
            is_anchor = key == "id" and tag in HEADING_TAGS and len(words) > 1
            if not is_anchor and MODIFIER_WORDS.isdisjoint(words):
                yield from words


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attrs and _HIDDEN_STYLE.search(attrs["style"]) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attrs
        or attrs.get("aria-hidden", "").lower() == "true"
    )
