"""Parse an HTML document into a tree of its visible elements in linear time.

The rules for omitted tags and hidden elements follow the WHATWG HTML standard. Inline styles and
embedded style sheets are applied; linked sheets are not fetched, and scripts are not run.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from orderlake.llm.html_styles import StyleSheet


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PREFORMATTED = _tag_set("pre listing xmp textarea")
# PARAGRAPHS are separated by a blank line; the remaining BLOCKS only start a new line.
PARAGRAPHS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("p blockquote dl figure hr table")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav optgroup option search section summary"
)

_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_HIDDEN_TAGS = (_RAW_TEXT_TAGS - PREFORMATTED) | _tag_set(
    "audio canvas datalist defs desc metadata rp template video"
)
# Safe to skip: every document implies these tags, and elements that belong in <head> are hidden.
_IMPLIED_TAGS = _tag_set("html head body")
_FOREIGN_TAGS = _tag_set("svg math")
_SCOPES = _tag_set("caption table td th template object")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption colgroup")
_TABLE_SCOPES = _tag_set("table template")
_STRUCTURAL_TAGS = (
    BLOCKS | _TABLE_PARTS | _SCOPES | _HIDDEN_TAGS | _tag_set("button select")
)
_PARAGRAPH_CLOSING_TAGS = BLOCKS - _tag_set("legend optgroup option textarea")
_BLOCK_DISPLAYS = {"block", "flex", "flow-root", "grid", "list-item", "table"}
_VISIBILITIES = {"visible": True, "hidden": False, "collapse": False}
_PRESERVED_WHITE_SPACE = {"pre", "pre-wrap", "break-spaces"}
_SCREEN_MEDIA = {"", "all", "screen"}

# Start tag -> (open tags it implicitly closes, scope tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, LISTS | _SCOPES),
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "option": ({"option"}, _SCOPES | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPES | {"select"}),
    "tr": (CELLS | {"tr", "caption", "colgroup"}, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPES | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPES)),
    **dict.fromkeys(
        ROW_GROUPS | {"caption", "colgroup"}, (_TABLE_PARTS, _TABLE_SCOPES)
    ),
}

# As in browsers, elements nested deeper than this are flattened. Their text is preserved.
_MAX_DEPTH = 128
_MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element and its child nodes. Its direct text is omitted unless it is `visible`."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    visible: bool = True
    styled_as_block: bool = False
    preformatted: bool = False
    children: list["Element | str"] = field(default_factory=list)


def parse_visible_tree(html: str) -> Element:
    """Parse any string as HTML, omitting content that a browser would not display."""
    root, css = _parse(html, StyleSheet())
    # Style sheets also apply to earlier elements, so parse again if there are relevant rules.
    return _parse(html, stylesheet)[0] if (stylesheet := StyleSheet(css)) else root


def _parse(html: str, stylesheet: StyleSheet) -> tuple[Element, str]:
    """Return the tree with `stylesheet` applied, and the page's embedded CSS for screen media."""
    builder = _TreeBuilder(stylesheet)
    css = []
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_decode_entities(html[position : markup.start()]))
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if markup["slash"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["attributes"])
        if tag in _RAW_TEXT_TAGS and builder.current.tag == tag:
            raw_text = html[
                position : _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            builder.add_text(
                _decode_entities(raw_text) if tag == "textarea" else raw_text
            )
            position += len(raw_text)
            if tag == "style" and builder.styles_the_screen():
                css.append(raw_text)
    builder.add_text(_decode_entities(html[position:]))
    return builder.root, "\n".join(css)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid stack scans."""

    def __init__(self, stylesheet: StyleSheet):
        self.root = Element("body")
        self._sheet = stylesheet
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    @property
    def current(self) -> Element:
        return self._open[-1]

    def styles_the_screen(self) -> bool:
        media = self.current.attributes.get("media", "").strip().lower()
        return media in _SCREEN_MEDIA and "template" not in self._depths

    def add_text(self, text: str) -> None:
        if text and self.current.visible:
            self.current.children.append(text)

    def start(self, tag: str, attribute_text: str = "") -> None:
        if tag in _TABLE_PARTS and "table" not in self._depths:
            self.add_text(" ")
            return
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_all(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _PARAGRAPH_CLOSING_TAGS:
            self._end_all({"p"}, _SCOPES)
        if tag in HEADINGS and self.current.tag in HEADINGS:
            self.end(tag)
        if tag in CELLS and self._innermost({"tr"}) < self._innermost(_TABLE_SCOPES):
            self.start("tr")
        element = self._attach(tag, attribute_text)
        is_foreign = tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS)
        if tag not in _VOID_TAGS and not (is_foreign and attribute_text.endswith("/")):
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.current.tag:
            self._close_to(len(self._open) - 1)
            return
        if tag in _TABLE_PARTS or tag in _TABLE_SCOPES:
            scope_tags = _TABLE_SCOPES
        else:
            scope_tags = _SCOPES if tag in _STRUCTURAL_TAGS else _STRUCTURAL_TAGS
        depth = self._innermost(HEADINGS if tag in HEADINGS else {tag})
        if depth and depth >= self._innermost(
            scope_tags | LISTS if tag == "li" else scope_tags
        ):
            self._close_to(depth)
        elif tag in ("p", "br"):
            self._attach(tag, "")

    def _attach(self, tag: str, attribute_text: str) -> Element:
        """Create and attach an element. Hidden elements and their subtrees stay detached."""
        matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        style = self._sheet.style(tag, attributes)
        visible = _VISIBILITIES.get(style.get("visibility"), self.current.visible)
        element = Element(
            tag, attributes, visible, style.get("display") in _BLOCK_DISPLAYS
        )
        element.preformatted = (
            tag in PREFORMATTED or style.get("white-space") in _PRESERVED_WHITE_SPACE
        )
        hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        if (
            tag in _HIDDEN_TAGS
            or style.get("display", "none" if hidden else "") == "none"
        ):
            return element
        if len(self._open) < _MAX_DEPTH or tag in _VOID_TAGS:
            self.current.children.append(element)
        else:
            element.children = self.current.children
            self._mark_flattened(element)
        return element

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _end_all(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        while (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self._close_to(depth)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if len(self._open) >= _MAX_DEPTH:
                self._mark_flattened(element)

    @staticmethod
    def _mark_flattened(element: Element) -> None:
        if element.tag in _STRUCTURAL_TAGS:
            element.children.append(Element("div"))
