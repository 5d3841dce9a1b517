"""Tokenize an HTML page into a flat sequence of tags and text runs, classified for scoring."""

import html
import re
from collections import Counter
from collections.abc import Collection
from functools import lru_cache
from typing import NamedTuple

# Elements whose content is code or is not rendered. Everything up to the end tag is raw text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to parse integers with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by their effect on text flow. All others are containers.
_ELEMENTS_BY_KIND = {
    "inline": """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt
        ruby s samp small span strike strong sub sup time tt u var wbr""",
    "paragraph": "blockquote br figcaption figure h1 h2 h3 h4 h5 h6 p pre",
    "item": "caption dd dl dt li ol table tbody td tfoot th thead tr ul",
}
_KIND_BY_ELEMENT = {
    name: kind for kind, names in _ELEMENTS_BY_KIND.items() for name in names.split()
}
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = set("dd dt li option td th tr".split())

# Boilerplate is detected by element name, ARIA role, or keywords in the class or id attribute.
_BOILERPLATE_ELEMENTS = set(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Elements that count as boilerplate even if they contain the heading.
_ALWAYS_BOILERPLATE = ("aside", "dialog", "footer", "header", "nav")
# Words indicating that a class describes a layout or topic (e.g. "has-sidebar"), not the element.
_QUALIFIERS = set("category has no tag with without".split())


class Token(NamedTuple):
    """A text run or tag.

    Text has the kind ``word`` or ``link_word``, and its ``size`` is its word count.
    A tag has size 1 and the kind ``inline``, ``paragraph``, ``item``, ``container`` or
    ``furniture`` (boilerplate). Its text is a newline if it marks a block boundary.
    """

    kind: str
    size: int
    text: str
    position: int


class Page(NamedTuple):
    tokens: list[Token]
    # Token range of the element that the markup identifies as the article, if any.
    marked: range | None


class _OpenElement(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    name: str
    position: int
    first_token: int
    mark: int = 0
    in_furniture: bool = False
    in_link: bool = False
    in_article: bool = False


def tokenize(markup: str) -> Page:
    """Tokenize HTML in worst-case linear time, collapsing each boilerplate element into one tag.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. If that
    hides the heading and no other article is found, the wrappers are reparsed as containers.
    """
    parser = _PageParser(markup)
    if parser.wrappers and not parser.has_heading and parser.marked() is None:
        parser = _PageParser(markup, containers=parser.wrappers)
    return Page(parser.tokens, parser.marked())


class _PageParser:
    def __init__(self, markup: str, containers: Collection[int] = ()) -> None:
        """Parse ``markup``. Start tags at the offsets in ``containers`` are never boilerplate."""
        self.tokens: list[Token] = []
        self.wrappers: set[int] = set()
        self._containers = containers
        self._words_before = [0]
        self._last_heading = -1
        self._open = [_OpenElement("", -1, 0)]
        self._open_names = Counter()
        self._marks: list[tuple[int, bool, int, range]] = []
        self._read(markup)

    @property
    def has_heading(self) -> bool:
        return self._last_heading >= 0

    def marked(self) -> range | None:
        """Return the token range of the main article element, if any.

        Teasers and comments are also marked up as articles, but are short and lack the heading.
        """
        candidates = [
            (priority, has_heading, words, span)
            for priority, has_heading, words, span in self._marks
            if words
            and (has_heading == self.has_heading or 3 * words >= self._words_before[-1])
        ]
        return (
            max(candidates, key=lambda candidate: candidate[:3])[3]
            if candidates
            else None
        )

    def _read(self, markup: str) -> None:
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._text(markup[position : match.start()], position)
            position = match.end()
            _, closing_slash, name, attributes = match.groups()
            if closing_slash:
                self._end_tag(name.lower(), match.start())
            elif name:
                self._start_tag(name.lower(), attributes, match.start())
        self._text(markup[position:], position)
        while len(self._open) > 1:
            self._close(self._open[-1].name)

    def _text(self, raw: str, position: int) -> None:
        parent = self._open[-1]
        if raw and not parent.in_furniture:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw)).replace(
                "\n", " "
            )
            self._add(
                "link_word" if parent.in_link else "word",
                len(text.split()),
                text,
                position,
            )

    def _start_tag(self, name: str, attributes: str, position: int) -> None:
        kind = _KIND_BY_ELEMENT.get(name, "container")
        if kind != "inline" and name != "br":
            self._close("p")
        if name == "a" or (name == self._open[-1].name and name in _CLOSED_BY_SIBLING):
            self._close(name)
        parent = self._open[-1]
        is_boilerplate, priority = _classify_element(name, attributes)
        is_boilerplate = is_boilerplate or (name == "header" and not parent.in_article)
        is_boilerplate = is_boilerplate and position not in self._containers
        if name == "h1" and not parent.in_furniture:
            self._last_heading = len(self.tokens)
        elif (
            name == "h1"
            and not self.wrappers
            and not any(map(self._open_names.get, _ALWAYS_BOILERPLATE))
        ):
            self.wrappers = {element.position for element in self._open}
        if not parent.in_furniture:
            text = "" if kind == "inline" else "\n"
            self._add("furniture" if is_boilerplate else kind, 1, text, position)
        if (
            name in _VOID_ELEMENTS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        inherited = (
            parent.in_furniture or is_boilerplate,
            parent.in_link or name == "a",
            parent.in_article or priority > 0,
        )
        self._open.append(
            _OpenElement(name, position, len(self.tokens), priority, *inherited)
        )
        self._open_names[name] += 1

    def _end_tag(self, name: str, position: int) -> None:
        was_in_boilerplate = self._open[-1].in_furniture
        self._close(name)
        if not was_in_boilerplate:
            kind = _KIND_BY_ELEMENT.get(name, "container")
            self._add(kind, 1, "" if kind == "inline" else "\n", position)

    def _add(self, kind: str, size: int, text: str, position: int) -> None:
        self.tokens.append(Token(kind, size, text, position))
        self._words_before.append(
            self._words_before[-1] + (size if kind == "word" else 0)
        )

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        while self._open_names.get(name):
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.mark:
                span = range(element.first_token, len(self.tokens))
                words = self._words_before[span.stop] - self._words_before[span.start]
                self._marks.append(
                    (element.mark, self._last_heading in span, words, span)
                )
            if element.name == name:
                return


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> tuple[bool, int]:
    """Return whether an element is boilerplate, and its priority: 2 (article), 1 (main) or 0."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    has_boilerplate_name = any(
        words & _BOILERPLATE_NAMES and not words & _QUALIFIERS
        for words in (
            {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", n)} for n in names
        )
    )
    is_boilerplate = (
        name in _BOILERPLATE_ELEMENTS
        or role in _BOILERPLATE_ROLES
        or (has_boilerplate_name and name not in ("html", "body", "main"))
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    if name == "article" or attrs.get("itemprop") == "articleBody":
        return is_boilerplate, 2
    return is_boilerplate, int(name == "main" or role == "main")
