"""Chat template compiler: parses source into an AST, folds constants and emits Python closures.

The language is a small subset of the Jinja syntax that chat models are commonly published with:

    {{ value }}   {# comment #}   {% set name = value %}   {%- and -%} trim whitespace
    {% if %} {% elif %} {% else %} {% endif %}   {% for name in values %} {% endfor %}
    {% generation %} {% endgeneration %}         marks the text that the loss is computed on

Expressions support strings, integers, lists, variables, `a.b`, `a[b]`, `a | filter`, `+ - % ~`,
comparisons, `in`, `not in`, `and`, `or`, `not`, and `a if b else c`. Templates are sandboxed:
there are no function calls, and `a.b` only looks up keys, never attributes. Resource limits
protect the executor: lists cannot be nested, AST depth is capped at 100, and characters produced
or scanned and loop iterations count against a work budget proportional to the input size.

A template must loop over `messages` exactly once, at the top level, and each turn sees only its
own message and `loop`. Any contiguous range of turns can therefore be rendered independently.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is invalid or cannot be rendered for a conversation."""


class Node(NamedTuple):
    """An AST node. `value` holds a constant, a variable name or an operation name."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderResult:
    """Rendered text, and the [start, end) spans of its generation blocks in code points."""

    work_left: int
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def spend(self, cost: int) -> None:
        """Charge characters or loop iterations to the work budget, raising if it is exceeded."""
        self.work_left -= cost
        if self.work_left < 0:
            raise TemplateError(
                "the template does too much work for the size of its input"
            )


def _to_text(value: Any) -> str:
    if isinstance(value, (list, dict)):
        raise TemplateError("only strings and numbers can be written as text")
    return "" if value is None else str(value)


def _size(value: Any) -> int:
    return len(value) if isinstance(value, (str, list)) else 0


def _to_flat_list(*items: Any) -> list:
    if any(isinstance(item, list) for item in items):
        raise TemplateError("a list cannot hold lists")
    return list(items)


def _apply_operation(operation: str, operands: Sequence[Any]) -> Any:
    try:
        return _OPERATIONS[operation](*operands)
    except (TypeError, ZeroDivisionError) as exc:
        raise TemplateError(f"cannot apply {operation!r}: {exc}") from exc


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    indexable = isinstance(container, (str, list)) and isinstance(key, int)
    return (
        container[key]
        if indexable and -len(container) <= key < len(container)
        else None
    )


_FILTERS = {
    "upper": lambda value: _to_text(value).upper(),
    "lower": lambda value: _to_text(value).lower(),
    "title": lambda value: _to_text(value).title(),
    "trim": lambda value: _to_text(value).strip(),
    "length": lambda value: len(value or ""),
}
_OPERATIONS = _FILTERS | {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "not": operator.not_,
    "item": _get_item,
    "list": _to_flat_list,
}
# Operators from lowest to highest precedence.
_PRECEDENCE = [
    {"or"},
    {"and"},
    {"not"},
    {"==", "!=", "<", "<=", ">", ">=", "in"},
    {"~"},
]
_PRECEDENCE += [{"+", "-"}, {"%"}]
_KEYWORDS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_EMPTY_BLOCK = Node("block")
_MAX_DEPTH = 100
_WORK_PER_CHARACTER = 64
# Reading this many characters (e.g. in a comparison) costs the same as producing one.
_READS_PER_WORK = 64


def parse(source: str) -> Node:
    """Parse template source into an AST."""
    try:
        tree = _parse_block(deque(_split_tags(source)), set())[0]
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None
    level = [tree]
    for _ in range(_MAX_DEPTH):
        level = [child for node in level for child in node.children]
    if level:
        raise TemplateError("the template is nested too deeply")
    return tree


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate constant expressions at compile time and merge adjacent text nodes."""
    kind, value, children = node
    if kind == "name" and value in constants:
        return Node("constant", constants[value])
    if kind in ("set", "for") and value in constants:
        raise TemplateError(f"{value} is a constant")
    if kind in ("choice", "and", "or"):
        return _fold_branches(node, constants)
    children = tuple(fold_constants(child, constants) for child in children)
    all_constant = all(child.kind == "constant" for child in children)
    if kind == "operation" and all_constant:
        return Node(
            "constant", _apply_operation(value, [child.value for child in children])
        )
    if kind == "output" and all_constant:
        return Node("text", _to_text(children[0].value))
    if kind != "block":
        return Node(kind, value, children)
    merged: list[Node] = []
    for child in children:
        for stmt in child.children if child.kind == "block" else [child]:
            if stmt.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", merged[-1].value + stmt.value)
            elif stmt != Node("text", ""):
                merged.append(stmt)
    return Node("block", None, tuple(merged))


def _fold_branches(node: Node, constants: Mapping[str, Any]) -> Node:
    """Fold a conditional or `and`/`or` node, pruning dead branches if its condition is constant."""
    condition = fold_constants(node.children[0], constants)
    branches = node.children[1:]
    if condition.kind != "constant":
        return Node(
            node.kind,
            None,
            (condition, *(fold_constants(branch, constants) for branch in branches)),
        )
    if node.kind == "choice":
        return fold_constants(branches[0 if condition.value else 1], constants)
    short_circuits = bool(condition.value) == (node.kind == "or")
    return condition if short_circuits else fold_constants(branches[0], constants)


class Template:
    """A compiled template. `constants` are plain values, such as a model's special tokens."""

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None):
        stmts = fold_constants(parse(source), constants or {}).children
        messages_node = Node("name", "messages")
        iterables = [stmt.children[0] if stmt.kind == "for" else None for stmt in stmts]
        loop_indices = [
            i for i, iterable in enumerate(iterables) if iterable == messages_node
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template must loop over messages once, at its top level"
            )
        (loop_index,), defined_names = loop_indices, set()
        self._message = stmts[loop_index].value
        self._size = len(source) + len(repr(constants))
        self._opening = _compile_node(
            Node("block", None, stmts[:loop_index]), defined_names
        )
        self._turn = _compile_node(
            stmts[loop_index].children[1], defined_names | {self._message, "loop"}
        )
        self._closing = _compile_node(
            Node("block", None, stmts[loop_index + 1 :]), defined_names
        )

    def render(
        self,
        messages: Sequence[dict],
        start_index: int = 0,
        total_turns: int | None = None,
    ) -> RenderResult:
        """Render a conversation, or the slice of its `total_turns` turns starting at `start_index`."""
        total_turns = len(messages) if total_turns is None else total_turns
        input_chars = sum(
            len(str(value)) for message in messages for value in message.values()
        )
        budget = _WORK_PER_CHARACTER * (input_chars + self._size * (len(messages) + 1))
        scope, output = {}, RenderResult(budget)
        self._opening(scope, RenderResult(budget) if start_index else output)
        for index, message in enumerate(messages, start_index):
            self._turn(
                scope
                | {
                    self._message: message,
                    "loop": _make_loop_context(index, total_turns),
                },
                output,
            )
        if start_index + len(messages) == total_turns:
            self._closing(scope, output)
        return output


def _split_tags(source: str) -> Iterator[str | deque[str]]:
    """Yield literal text and each tag's tokens. Output tags are prefixed with the token `=`."""
    segments = _TAG_PATTERN.split(source)
    tags = ["", *segments[1::2], ""]
    for prev_tag, text, next_tag in zip(tags, segments[::2], tags[1:]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield text.rstrip() if next_tag[2:3] == "-" else text
        if next_tag[:2] in ("{{", "{%"):
            tokens = _TOKEN_PATTERN.findall(
                next_tag[2:-2].removeprefix("-").removesuffix("-")
            )
            yield deque(["=", *tokens] if next_tag[:2] == "{{" else tokens)


def _parse_block(segments: deque, end_tags: set[str]) -> tuple[Node, str, deque[str]]:
    """Parse up to an end tag. Return the block, that tag's keyword and its remaining tokens."""
    stmts = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, str):
            stmts.append(Node("text", segment))
            continue
        keyword = _consume_token(segment)
        if keyword not in end_tags:
            stmts.append(_parse_statement(keyword, segment, segments))
        if segment and keyword != "elif":
            raise TemplateError(f"did not expect {segment[0]!r}")
        if keyword in end_tags:
            return Node("block", None, tuple(stmts)), keyword, segment
    if end_tags:
        raise TemplateError(f"expected one of the tags {sorted(end_tags)}")
    return Node("block", None, tuple(stmts)), "", deque()


def _parse_statement(keyword: str, tokens: deque[str], segments: deque) -> Node:
    if keyword == "=":
        return Node("output", None, (_parse_value(tokens),))
    if keyword == "generation":
        return Node("generation", None, (_parse_block(segments, {"endgeneration"})[0],))
    if keyword == "set":
        name = _consume_token(tokens)
        _ = _consume_token(tokens, "=")
        return Node("set", name, (_parse_value(tokens),))
    if keyword == "for":
        name = _consume_token(tokens)
        _ = _consume_token(tokens, "in")
        return Node(
            "for", name, (_parse_value(tokens), _parse_block(segments, {"endfor"})[0])
        )
    if keyword != "if":
        raise TemplateError(f"did not expect the tag {keyword!r}")
    condition = _parse_value(tokens)
    else_branch = _EMPTY_BLOCK
    if tokens:
        raise TemplateError(f"did not expect {tokens[0]!r}")
    body, end_tag, remaining_tokens = _parse_block(segments, {"elif", "else", "endif"})
    if end_tag == "elif":
        else_branch = _parse_statement("if", remaining_tokens, segments)
    elif end_tag == "else":
        else_branch = _parse_block(segments, {"endif"})[0]
    return Node("choice", None, (condition, body, else_branch))


def _parse_value(tokens: deque[str]) -> Node:
    value = _parse_operations(tokens, 0)
    if not _accept_token(tokens, "if"):
        return value
    condition = _parse_operations(tokens, 0)
    else_branch = (
        _parse_value(tokens) if _accept_token(tokens, "else") else Node("constant")
    )
    return Node("choice", None, (condition, value, else_branch))


def _parse_operations(tokens: deque[str], level: int) -> Node:
    if level == len(_PRECEDENCE):
        return _parse_suffixes(_parse_atom(tokens), tokens)
    if "not" in _PRECEDENCE[level]:
        negated = _accept_token(tokens, "not")
        value = _parse_operations(tokens, level if negated else level + 1)
        return Node("operation", "not", (value,)) if negated else value
    left = _parse_operations(tokens, level + 1)
    if "in" in _PRECEDENCE[level] and _accept_token(tokens, "not"):
        _ = _consume_token(tokens, "in")
        right = _parse_operations(tokens, level + 1)
        return Node("operation", "not", (Node("operation", "in", (left, right)),))
    while tokens and tokens[0] in _PRECEDENCE[level]:
        op = tokens.popleft()
        right = _parse_operations(tokens, level + 1)
        kind, value = (op, None) if op in ("and", "or") else ("operation", op)
        left = Node(kind, value, (left, right))
    return left


def _parse_atom(tokens: deque[str]) -> Node:
    token = _consume_token(tokens)
    if token == "-":
        operand = _parse_operations(tokens, len(_PRECEDENCE))
        return Node("operation", "-", (Node("constant", 0), operand))
    if token == "(":
        value = _parse_value(tokens)
        _ = _consume_token(tokens, ")")
        return value
    if token == "[":
        items = []
        while not _accept_token(tokens, "]"):
            if items:
                _consume_token(tokens, ",")
            items.append(_parse_value(tokens))
        return Node("operation", "list", tuple(items))
    if token[0] in "'\"":
        return Node(
            "constant",
            re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1]),
        )
    if token.isdecimal() or token in _KEYWORDS:
        return Node("constant", int(token) if token.isdecimal() else _KEYWORDS[token])
    if token.isidentifier():
        return Node("name", token)
    raise TemplateError(f"did not expect {token!r}")


def _parse_suffixes(value: Node, tokens: deque[str]) -> Node:
    while True:
        if _accept_token(tokens, "."):
            value = Node(
                "operation", "item", (value, Node("constant", _consume_token(tokens)))
            )
        elif _accept_token(tokens, "["):
            value = Node("operation", "item", (value, _parse_value(tokens)))
            _ = _consume_token(tokens, "]")
        elif _accept_token(tokens, "|"):
            if (name := _consume_token(tokens)) not in _FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            value = Node("operation", name, (value,))
        else:
            return value


def _consume_token(tokens: deque[str], expected: str | None = None) -> str:
    if not tokens or expected not in (None, tokens[0]):
        raise TemplateError(f"expected {expected or 'more'} in a tag")
    return tokens.popleft()


def _accept_token(tokens: deque[str], token: str) -> bool:
    return bool(tokens and tokens[0] == token and tokens.popleft())


def _make_loop_context(index: int, length: int) -> dict:
    is_first = index == 0
    is_last = index == length - 1
    return {
        "index0": index,
        "index": index + 1,
        "first": is_first,
        "last": is_last,
        "length": length,
    }


def _compile_node(
    node: Node, defined_names: set[str]
) -> Callable[[dict, RenderResult], Any]:
    """Compile a node to a closure, adding any variables it sets to the in-scope `defined_names`."""
    kind, value, children = node
    if kind == "name" and value not in defined_names:
        raise TemplateError(f"{value} is not defined here")
    scopes = (
        [defined_names, defined_names | {value, "loop"}]
        if kind == "for"
        else [defined_names] * len(children)
    )
    child_fns = [_compile_node(child, names) for child, names in zip(children, scopes)]
    if kind == "set":
        defined_names.add(value)

    def write(text: str, output: RenderResult) -> None:
        output.spend(len(text))
        output.parts.append(text)
        output.length += len(text)

    def run_operation(scope: dict, output: RenderResult) -> Any:
        operands = [fn(scope, output) for fn in child_fns]
        result = _apply_operation(value, operands)
        if value not in ("item", "length", "not"):
            output.spend(_size(result) + sum(map(_size, operands)) // _READS_PER_WORK)
        return result

    def run_block(scope: dict, output: RenderResult) -> None:
        for fn in child_fns:
            fn(scope, output)

    def run_loop(scope: dict, output: RenderResult) -> None:
        items = child_fns[0](scope, output) or []
        if not isinstance(items, Collection):
            raise TemplateError(f"cannot loop over {items!r}")
        output.spend(len(items))
        for index, item in enumerate(items):
            child_fns[1](
                scope | {value: item, "loop": _make_loop_context(index, len(items))},
                output,
            )

    def run_generation(scope: dict, output: RenderResult) -> None:
        start = output.length
        num_prior_spans = len(output.spans)
        child_fns[0](scope, output)
        output.spans[num_prior_spans:] = [(start, output.length)]

    return {
        "constant": lambda scope, output: value,
        "name": lambda scope, output: scope.get(value),
        "operation": run_operation,
        "choice": lambda scope, output: child_fns[
            1 if child_fns[0](scope, output) else 2
        ](scope, output),
        "and": lambda scope, output: child_fns[0](scope, output)
        and child_fns[1](scope, output),
        "or": lambda scope, output: child_fns[0](scope, output)
        or child_fns[1](scope, output),
        "text": lambda scope, output: write(value, output),
        "output": lambda scope, output: write(
            _to_text(child_fns[0](scope, output)), output
        ),
        "set": lambda scope, output: scope.update({value: child_fns[0](scope, output)}),
        "block": run_block,
        "for": run_loop,
        "generation": run_generation,
    }[kind]
