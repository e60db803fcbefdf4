"""Compile chat templates by constant-folding the AST and converting the result to Python closures.

The compiler enforces the sandbox: a template can reference only its constants and the fields of the current turn, and
call only the functions listed here. Nothing is passed to ``eval``, and object attributes are not accessible.
"""

import operator
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from tabrisk.llm.template_syntax import Node, TemplateError, parse

# Operators are keyed by symbol and filters by "|" plus their name. The ``escape`` filter is added per template.
_FUNCTIONS = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda left, right: operator.index(left) % right,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}


class Turn(NamedTuple):
    """A message and its zero-based position in the conversation."""

    role: str
    text: str
    position: int
    n_turns: int


_MESSAGE_FIELDS = {
    "role": lambda turn: turn.role,
    "text": lambda turn: turn.text,
    "content": lambda turn: turn.text,
}
_LOOP_FIELDS = {
    "loop.index0": lambda turn: turn.position,
    "loop.index": lambda turn: turn.position + 1,
    "loop.first": lambda turn: turn.position == 0,
    "loop.last": lambda turn: turn.position == turn.n_turns - 1,
    "loop.length": lambda turn: turn.n_turns,
}


def make_escaper(control_tokens: Collection[str]) -> Callable[[str], str]:
    """Return an escaper that doubles backslashes and inserts one after each control token's first character."""
    if any(len(token) < 2 or "\\" in token for token in control_tokens):
        raise TemplateError(
            "a control string needs two characters or more, and no backslash"
        )
    pattern = re.compile(
        "|".join(
            [
                r"\\",
                *(f"{re.escape(t[0])}(?={re.escape(t[1:])})" for t in control_tokens),
            ]
        )
    )
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class RenderBuffer:
    """Accumulates rendered text and the code point spans covered by ``generation`` blocks."""

    def __init__(self):
        self.parts, self.size, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)

    def mark_since(self, start: int) -> None:
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        if start < self.size:
            self.spans.append((start, self.size))


def _get_constant_text(node: Node) -> str | None:
    is_constant = node.kind == "output" and node.children[0].kind == "constant"
    return str(node.children[0].value) if is_constant else None


def _flatten_sequence(children: Sequence[Node]) -> Node:
    """Flatten nested sequences into one and merge adjacent constant text nodes."""
    merged = []
    for node in (
        inner
        for child in children
        for inner in (child.children if child.kind == "sequence" else [child])
    ):
        text = _get_constant_text(node)
        if text and merged and (previous_text := _get_constant_text(merged[-1])):
            merged[-1] = Node(
                "output", children=(Node("constant", previous_text + text),)
            )
        elif text != "":
            merged.append(node)
    return Node("sequence", children=tuple(merged))


def fold(
    node: Node, constants: Mapping[str, Any], functions: Mapping[str, Callable]
) -> Node:
    """Constant-fold expressions that do not depend on the turn, and eliminate dead branches."""
    children = tuple(fold(child, constants, functions) for child in node.children)
    match node.kind:
        case "name" if node.value in constants:
            return Node("constant", constants[node.value])
        case "call" if node.value not in functions:
            raise TemplateError(f"unknown filter {node.value}")
        case "call" if all(child.kind == "constant" for child in children):
            return Node(
                "constant", functions[node.value](*(child.value for child in children))
            )
        case "call" if node.value in ("and", "or") and children[0].kind == "constant":
            return children[bool(children[0].value) == (node.value == "and")]
        case "if" if children[0].kind == "constant":
            return children[1] if children[0].value else children[2]
        case "sequence":
            return _flatten_sequence(children)
    return node._replace(children=children)


def _compile_node(
    node: Node, getters: Mapping[str, Callable], functions: Mapping[str, Callable]
) -> Callable:
    """Compile a node to a ``(turn, out)`` closure. Expressions return a value; statements write to ``out``."""
    value = node.value
    function = functions.get(node.value)
    match node.kind, [
        _compile_node(child, getters, functions)
        for child in node.children
        if node.kind != "for"
    ]:
        case "constant", _:
            return lambda turn, out: value
        case "name", _ if getter := getters.get(value):
            return lambda turn, out: getter(turn)
        case "name", _:
            raise TemplateError(f"unknown name {value!r}")
        case "call", [operand]:
            return lambda turn, out: function(operand(turn, out))
        case "call", [left, right]:
            return lambda turn, out: function(left(turn, out), right(turn, out))
        case "if", [condition, then_branch, else_branch]:
            return lambda turn, out: (
                then_branch(turn, out)
                if condition(turn, out)
                else else_branch(turn, out)
            )
        case "output", [expression]:
            return lambda turn, out: out.write(str(expression(turn, out)))
        case "sequence", statements:
            return lambda turn, out: [statement(turn, out) for statement in statements]
        case "generation", [body]:

            def render_generation(turn: Turn, out: RenderBuffer) -> None:
                start = out.size
                body(turn, out)
                out.mark_since(start)

            return render_generation
    raise TemplateError(
        "the loop over the messages cannot stand inside another statement"
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A template with a single message loop, its ``constants``, and the control tokens (``controls``) to ``escape``.

    The loop body can access only the current turn, so a long conversation can be split across many tasks.
    """

    source: str
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)
    controls: tuple[str, ...] = ()

    def _functions(self) -> dict[str, Callable]:
        return {**_FUNCTIONS, "|escape": make_escaper(self.controls)}

    def folded(self) -> Node:
        try:
            return fold(parse(self.source), self.constants, self._functions())
        except (TypeError, ZeroDivisionError, RecursionError) as error:
            raise TemplateError(
                f"an expression cannot be worked out: {error}"
            ) from error

    def compile(self) -> Callable[[Turn, RenderBuffer], None]:
        """Return a function that renders one turn. The first and last turns include the loop's prefix and suffix."""
        nodes = self.folded().children
        functions = self._functions()
        loop_indices = [i for i, node in enumerate(nodes) if node.kind == "for"]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one top-level loop over the messages"
            )
        (loop_index,) = loop_indices
        getters = {
            f"{nodes[loop_index].value}.{name}": getter
            for name, getter in _MESSAGE_FIELDS.items()
        } | _LOOP_FIELDS
        render_body = _compile_node(nodes[loop_index].children[0], getters, functions)
        render_prefix = _compile_node(
            Node("sequence", children=nodes[:loop_index]), {}, functions
        )
        render_suffix = _compile_node(
            Node("sequence", children=nodes[loop_index + 1 :]), {}, functions
        )

        def render(turn: Turn, out: RenderBuffer) -> None:
            if turn.position == 0:
                render_prefix(turn, out)
            render_body(turn, out)
            if turn.position == turn.n_turns - 1:
                render_suffix(turn, out)

        return render
