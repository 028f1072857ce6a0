"""Tokenize an HTML page into tags and text runs, each annotated with its structural context.

The parser makes one linear pass and tolerates malformed markup. It skips scripts, styles and comments.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

TAG, WORDS = "tag", "words"

# Page zones. Content is `MARKED` inside the main `article` or `main` element, `BESIDE` outside it,
# and `UNMARKED` if the page has neither. Boilerplate (menus, ads, etc.) is `FURNITURE`, or `INSET`
# when it is nested inside the main content element.
MARKED = "marked"
BESIDE = "beside"
UNMARKED = "unmarked"
FURNITURE = "furniture"
INSET = "inset"

# HTML elements grouped by layout and purpose.
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre br".split())
ITEM_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
)
CONTAINER_TAGS = frozenset(
    """address article aside body center details dialog div fieldset figcaption figure footer form
    head header hgroup hr html main menu nav section summary""".split()
)
BLOCK_TAGS = PROSE_TAGS | ITEM_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disclaimer footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
            .*?(?:</(?P=unseen)\b[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Classes such as `has-sidebar` or `tag-cookies` describe the content and don't indicate boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")


class Token(NamedTuple):
    """A tag or text run. `name` is the tag name; for text, the enclosing block or `a` in a link."""

    kind: str
    name: str
    count: int
    furniture: bool
    start: int
    end: int


@dataclass
class _ContentSpan:
    """The token range [`first`, `end`) of a candidate main content element."""

    first: int
    end: int = 0
    words: int = 0
    titled: bool = False


class _Element(NamedTuple):
    """An open element, with the page's total and headline word counts before its `start` offset."""

    name: str
    block: str
    furniture: bool
    mark: _ContentSpan
    start: int = 0
    words_before: int = 0
    headline_before: int = 0


def tokenize(html: str) -> tuple[list[Token], list[str]]:
    """Return the page's tokens and the zone of each token.

    An element containing the headline and most of the words is a page wrapper, even if it is a form
    or has a class such as `content-sidebar`. Pages with such a wrapper are parsed a second time.
    """
    parser = _PageParser(html, wrappers=set())
    if wrappers := {
        start
        for start, word_count in parser.headed.items()
        if 2 * word_count > parser.words
    }:
        parser = _PageParser(html, wrappers)
    return parser.tokens, parser.zones()


class _PageParser:
    """HTML parser. `headed` maps start offset to word count for boilerplate containing a headline."""

    def __init__(self, html: str, wrappers: set[int]):
        self.tokens: list[Token] = []
        self.headed: dict[int, int] = {}
        self.words = self._headline_words = 0
        self._wrappers = wrappers
        self._marks = [_ContentSpan(0, 0)]
        self._open = Counter({"": 1})
        root = _Element("", "body", False, self._marks[0])
        self._stack, position = [root, root], 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_words(html, position, match.start())
            if match["name"]:
                handler = self._close if match["closing"] else self._begin
                handler(match["name"].lower(), match)
            position = match.end()
        self._add_words(html, position, len(html))
        self._end("")

    def zones(self) -> list[str]:
        """Return each token's zone. The main span is chosen by headline presence, then word count."""
        main_span = max(
            reversed(self._marks), key=lambda span: (span.titled, span.words)
        )
        inside_zones = MARKED, INSET
        outside_zones = UNMARKED if main_span is self._marks[0] else BESIDE, FURNITURE
        return [
            (
                inside_zones
                if main_span.first <= index < main_span.end
                else outside_zones
            )[token.furniture]
            for index, token in enumerate(self.tokens)
        ]

    def _add_words(self, html: str, start: int, end: int) -> None:
        if start == end:
            return
        parent = self._stack[-1]
        word_count = len(html[start:end].split())
        name = "a" if self._open["a"] else parent.block
        self.tokens.append(Token(WORDS, name, word_count, parent.furniture, start, end))
        self.words += word_count
        self._headline_words += word_count * (parent.block == "h1")
        if word_count and not parent.furniture:
            parent.mark.words += word_count
            parent.mark.titled |= (
                parent.block == "h1" and parent.mark is not self._marks[0]
            )

    def _add_tag(self, name: str, is_boilerplate: bool, match: re.Match) -> None:
        normalized_name = name if name in BLOCK_TAGS or name == "a" else "inline"
        self.tokens.append(
            Token(TAG, normalized_name, 1, is_boilerplate, *match.span())
        )

    def _begin(self, name: str, match: re.Match) -> None:
        if name in BLOCK_TAGS and name != "br":
            self._end("p")
            if name == self._stack[-1].block and name in ITEM_TAGS:
                self._end(name)
        parent = self._stack[-1]
        is_boilerplate = self._is_furniture(name, match)
        span = parent.mark
        self._add_tag(name, is_boilerplate, match)
        if (
            name in VOID_TAGS
            or match["attributes"].endswith("/")
            and name not in BLOCK_TAGS
        ):
            return
        if name in ("article", "main") and not is_boilerplate:
            span = _ContentSpan(len(self.tokens))
            self._marks.append(span)
        block = name if name in BLOCK_TAGS else parent.block
        start_state = match.start(), self.words, self._headline_words
        self._stack.append(_Element(name, block, is_boilerplate, span, *start_state))
        self._open[name] += 1

    def _close(self, name: str, match: re.Match) -> None:
        self._add_tag(name, self._end(name).furniture, match)

    def _end(self, name: str) -> _Element:
        """Close the innermost open element with this name, if any, and all its open descendants."""
        element = self._stack[-1]
        while self._open[name]:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.mark is not self._stack[-1].mark:
                element.mark.end = len(self.tokens)
            if element.furniture and self._headline_words > element.headline_before:
                self.headed[element.start] = self.words - element.words_before
            if element.name == name:
                break
        return element

    def _is_furniture(self, name: str, match: re.Match) -> bool:
        parent = self._stack[-1]
        if name in ("html", "body", "main"):
            return False
        # Treat a nested article as a comment on the outer article.
        if parent.furniture or name == "article" and self._open["article"]:
            return True
        signals = {name} & BOILERPLATE_TAGS
        if match.start() in self._wrappers:
            signals.discard("form")
        elif match["attributes"]:
            signals |= _find_boilerplate_keywords(match["attributes"].lower())
        # An article's own header contains its headline, so it is not boilerplate.
        return bool(signals if parent.mark is self._marks[0] else signals - {"header"})


def _find_boilerplate_keywords(attributes: str) -> set[str]:
    keywords = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name in ("class", "id", "role"):
            keywords |= BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", value))
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            keywords.add("hidden")
    return keywords
