"""Parse chat templates into an abstract syntax tree (AST). The language is a small subset of Jinja.

    {{ expression }}                              {# comment #}
    {% if e %} {% elif e %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% generation %} {% endgeneration %}          marks the text that a model is trained to produce

Expressions support strings, integers, ``true``, ``false``, dotted names, ``value | filter``, ``%``, ``+``, ``-``,
``~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``. A ``-`` next to a tag's delimiter strips
the whitespace on that side of the tag.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from tabrisk.errors import TabriskError


class TemplateError(TabriskError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


class Node(NamedTuple):
    """An AST node. ``kind`` is one of constant, name, call, if, sequence, output, generation or for."""

    kind: str
    value: str | int | bool | None = None
    children: tuple = ()


_STRING_PATTERN = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_TAG_PATTERN = re.compile(
    rf"""\{{#.*?#\}}|(\{{[{{%])(-?)((?:{_STRING_PATTERN}|[^'"])*?)(-?)([}}%]\}})""",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|[0-9]+|[A-Za-z_][\w.]*|[=!<>]=|\S", re.DOTALL
)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
# Higher values bind more tightly.
_OPERATOR_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys("== != < <= > >= in".split(), 4),
    "+": 5,
    "-": 5,
    "~": 6,
    "%": 7,
}
_NOT_PRECEDENCE = 3


class _ExpressionParser:
    """Precedence-climbing parser for the tokens of a single tag."""

    def __init__(self, tokens: list[str]):
        self._tokens = deque(tokens)

    def whole(self) -> Node:
        node = self._conditional()
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[0]!r}")
        return node

    def _takes(self, token: str) -> bool:
        return bool(
            self._tokens and self._tokens[0] == token and self._tokens.popleft()
        )

    def _next(self, expected: str | None = None) -> str:
        if not self._tokens or expected not in (None, self._tokens[0]):
            raise TemplateError(f"expected {expected or 'a value'} in an expression")
        return self._tokens.popleft()

    def _conditional(self) -> Node:
        node = self._binary(0)
        if not self._takes("if"):
            return node
        condition = self._binary(0)
        self._next("else")
        return Node("if", children=(condition, node, self._conditional()))

    def _binary(self, parent_precedence: int) -> Node:
        left = (
            Node("call", "not", (self._binary(_NOT_PRECEDENCE),))
            if self._takes("not")
            else self._filtered()
        )
        while (
            self._tokens
            and _OPERATOR_PRECEDENCE.get(self._tokens[0], 0) > parent_precedence
        ):
            operator = self._next()
            left = Node(
                "call", operator, (left, self._binary(_OPERATOR_PRECEDENCE[operator]))
            )
        return left

    def _filtered(self) -> Node:
        node = self._atom()
        while self._takes("|"):
            node = Node("call", f"|{self._next()}", (node,))
        return node

    def _atom(self) -> Node:
        token = self._next()
        if token == "(":
            node = self._conditional()
            self._next(")")
            return node
        if token[0] in "'\"":
            text = re.sub(
                r"\\(.)",
                lambda match: _ESCAPES.get(match[1], match[1]),
                token[1:-1],
                flags=re.DOTALL,
            )
            return Node("constant", text)
        if token in ("true", "false"):
            return Node("constant", token == "true")
        return Node("constant", int(token)) if token.isdecimal() else self._name(token)

    def _name(self, name: str) -> Node:
        """Parse a name, normalising subscripts such as ``message['role']`` to ``message.role``."""
        while self._takes("["):
            if (key := self._atom()).kind != "constant":
                raise TemplateError(f"the field of {name} must be a constant")
            self._next("]")
            name += f".{key.value}"
        return Node("name", name)


def _tokenize_template(source: str) -> Iterator[Node | list[str]]:
    """Yield output nodes for plain text and ``{{ }}`` tags, and a token list for each ``{% %}`` tag."""
    position, lstrip_next = 0, ""
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if lstrip_next else text
        yield Node(
            "output",
            children=(Node("constant", text.rstrip() if tag and tag[2] else text),),
        )
        if tag is None:
            return
        (opening, _, content, lstrip_next, closing), position = tag.groups(), tag.end()
        if (opening, closing) == ("{{", "}}"):
            yield Node(
                "output",
                children=(_ExpressionParser(_TOKEN_PATTERN.findall(content)).whole(),),
            )
        elif (opening, closing) == ("{%", "%}"):
            yield _TOKEN_PATTERN.findall(content)
        elif opening:
            raise TemplateError(f"{opening} is closed by {closing}")


def _parse_block(
    items: Iterator[Node | list[str]], *end_keywords: str
) -> tuple[Node, list[str]]:
    """Parse until one of ``end_keywords``, returning the block and the tokens of its closing statement."""
    children = []
    for item in items:
        match item:
            case Node():
                children.append(item)
            case [keyword, *_] if keyword in end_keywords:
                return Node("sequence", children=tuple(children)), item
            case ["if", *condition_tokens]:
                children.append(_parse_if(items, condition_tokens))
            case ["for", loop_var, "in", "messages"]:
                children.append(
                    Node("for", loop_var, (_parse_block(items, "endfor")[0],))
                )
            case ["generation"]:
                children.append(
                    Node(
                        "generation",
                        children=(_parse_block(items, "endgeneration")[0],),
                    )
                )
            case _:
                raise TemplateError(f"unexpected statement: {' '.join(item)}")
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return Node("sequence", children=tuple(children)), []


def _parse_if(items: Iterator[Node | list[str]], condition_tokens: list[str]) -> Node:
    then_branch, (keyword, *elif_tokens) = _parse_block(items, "elif", "else", "endif")
    if keyword == "elif":
        else_branch = _parse_if(items, elif_tokens)
    else:
        else_branch = (
            _parse_block(items, "endif")[0] if keyword == "else" else Node("sequence")
        )
    return Node(
        "if",
        children=(
            _ExpressionParser(condition_tokens).whole(),
            then_branch,
            else_branch,
        ),
    )


def parse(source: str) -> Node:
    return _parse_block(_tokenize_template(source))[0]
