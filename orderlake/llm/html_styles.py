"""Resolve the subset of CSS that controls text visibility and whitespace handling."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

_HIDDEN_VALUES = {"none", "hidden", "collapse"}
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)(\s*+!\s*+important)?"
)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?(?:[\w-]|\\.)++")
# Specificity by selector prefix. Tag selectors have specificity 0.
_SPECIFICITY = {".": 1, "#": 2}
_INLINE_SPECIFICITY = 3


class StyleSheet:
    """The `display`, `visibility` and `white-space` rules of a page.

    Only rules with a single tag, class or id selector take part in the cascade. Other rules, such
    as those with a combinator or inside `@media`, never hide text. If one of them could make an
    element visible, the sheet does not hide that element, so ambiguous cases always keep the text.
    """

    def __init__(self, css: str = ""):
        self._declared: dict[str, dict[str, tuple]] = defaultdict(dict)
        self._may_show: set[tuple[str, str]] = set()
        for order, (selectors, body, is_nested) in enumerate(_parse_rules(css)):
            declarations = _parse_declarations(body)
            for selector in map(
                str.strip, selectors.split(",") if declarations else ()
            ):
                for name, (important, value) in declarations.items():
                    if not is_nested and _SIMPLE_SELECTOR_PATTERN.fullmatch(selector):
                        ranked_value = (
                            important,
                            _SPECIFICITY.get(selector[0], 0),
                            order,
                            value,
                        )
                        properties = self._declared[_normalise_selector(selector)]
                        properties[name] = max(
                            properties.get(name, ranked_value), ranked_value
                        )
                    elif value not in _HIDDEN_VALUES:
                        subject = re.split(r"[\s>+~]", selector)[-1]
                        self._may_show |= {
                            (_normalise_selector(part), name)
                            for part in _SIMPLE_SELECTOR_PATTERN.findall(subject)
                        }

    def __bool__(self) -> bool:
        return bool(self._declared)

    def style(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded property values, including its inline `style`."""
        if not self._declared and "style" not in attributes:
            return {}
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        keys = [tag, f"#{attributes.get('id', '')}", *classes]
        declarations = [
            (ranked_value, name)
            for key in keys
            for name, ranked_value in self._declared.get(key, {}).items()
        ]
        names = {name for _, name in declarations}
        ambiguous_names = {
            name for name in names for key in keys if (key, name) in self._may_show
        }
        declarations = [
            (ranked_value, name)
            for ranked_value, name in declarations
            if name not in ambiguous_names or ranked_value[-1] not in _HIDDEN_VALUES
        ]
        for name, (important, value) in _parse_declarations(
            attributes.get("style", "")
        ).items():
            declarations.append(((important, _INLINE_SPECIFICITY, 0, value), name))
        return {name: ranked_value[-1] for ranked_value, name in sorted(declarations)}


def _parse_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield `(selectors, body, is_nested)` for each CSS rule."""
    parts = re.split("([{}])", _COMMENT_PATTERN.sub(" ", css))
    open_rules = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            open_rules.append(text.rpartition(";")[2])
        elif open_rules:
            yield open_rules.pop(), text, bool(open_rules)


def _parse_declarations(body: str) -> dict[str, tuple[bool, str]]:
    """Map each property to its last `(important, value)`, giving `!important` precedence."""
    declarations = sorted(
        _DECLARATION_PATTERN.findall(body.lower()), key=lambda parts: bool(parts[2])
    )
    return {name: (bool(important), value) for name, value, important in declarations}


def _normalise_selector(selector: str) -> str:
    return (
        selector.replace("\\", "") if selector[0] in _SPECIFICITY else selector.lower()
    )
