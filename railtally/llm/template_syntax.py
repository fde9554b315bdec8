"""AST and parser for the chat template language, a small subset of Jinja.

    {{ expression }}    {# comment #}    {% set name = expression %}
    {% if x %} ... {% elif y %} ... {% else %} ... {% endif %}
    {% for name in list %} ... {% endfor %}    {% generation %} ... {% endgeneration %}

A minus in a tag delimiter, as in `{%-`, strips adjacent whitespace. Expressions support strings,
integers, true, false and none, variables, `a.b` and `a[b]`, filters after `|`, the operators
below, `not`, and `a if b else c`. Function calls are not supported.
"""

import re
from collections import deque
from dataclasses import dataclass

_TAG_REGEX = re.compile(
    r"""(?:\s*\{([{%])-|\{([{%]))((?:"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|[^"'])*?)"""
    r"(?:-[}%]\}\s*|[}%]\})|\{#.*?#\}",
    re.DOTALL,
)
_TOKEN_REGEX = re.compile(
    r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|not in\b|\w+|[=!<>]=|\S""", re.DOTALL
)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_NOT_PRECEDENCE = 3
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(["==", "!=", "<", "<=", ">", ">=", "in", "not in"], 4),
    **dict.fromkeys(["+", "-"], 5),
    "~": 6,
    "%": 7,
}


class TemplateError(ValueError):
    """Raised when a template is invalid or uses unsupported syntax."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    operation: str
    operands: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional whose branches are either both expressions or both blocks."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Output:
    value: "Node"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Node"


@dataclass(frozen=True)
class Block:
    statements: tuple["Node", ...]


@dataclass(frozen=True)
class Loop:
    name: str
    items: "Node"
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Node = (
    Constant
    | Variable
    | Apply
    | Conditional
    | Output
    | Assign
    | Block
    | Loop
    | Generation
)


def parse(source: str) -> Block:
    return _Parser(source).block(until=("<end>",))[0]


class _Parser:
    """Recursive descent parser over a token stream that holds literal text as `Output` nodes."""

    def __init__(self, source: str):
        self.tokens, position = deque(), 0
        for tag in _TAG_REGEX.finditer(source):
            self.add_text(source[position : tag.start()])
            if delimiter := tag[1] or tag[2]:
                open_token = "{{" if delimiter == "{" else "{%"
                self.tokens.extend(
                    [open_token, *_TOKEN_REGEX.findall(tag[3]), "<close>"]
                )
            position = tag.end()
        self.add_text(source[position:])
        self.tokens.extend(["{%", "<end>"])

    def add_text(self, text: str) -> None:
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        self.tokens.append(Output(Constant(text)))

    def accept(self, token: str) -> bool:
        if matched := self.tokens[0] == token:
            self.tokens.popleft()
        return matched

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"Expected {token}, found {self.tokens[0]}")

    def name(self) -> str:
        if not self.tokens[0].isidentifier():
            raise TemplateError(f"Expected a name, found {self.tokens[0]}")
        return self.tokens.popleft()

    def expression_then(self, close_token: str) -> Node:
        value = self.expression()
        self.expect(close_token)
        return value

    def block(self, until: tuple[str, ...]) -> tuple[Block, str]:
        statements = []
        while True:
            if self.accept("{{"):
                statements.append(Output(self.expression_then("<close>")))
            elif not self.accept("{%"):
                statements.append(self.tokens.popleft())
            elif (keyword := self.tokens.popleft()) in until:
                return Block(tuple(statements)), keyword
            else:
                statements.append(self.statement(keyword))
                self.expect("<close>")

    def body(self, *until: str) -> tuple[Block, str]:
        self.expect("<close>")
        return self.block(until)

    def statement(self, keyword: str) -> Node:
        match keyword:
            case "if":
                test, (then, end_tag) = self.expression(), self.body(
                    "elif", "else", "endif"
                )
                if end_tag == "elif":
                    return Conditional(test, then, Block((self.statement("if"),)))
                return Conditional(
                    test,
                    then,
                    self.body("endif")[0] if end_tag == "else" else Block(()),
                )
            case "for":
                name = self.name()
                self.expect("in")
                return Loop(name, self.binary(), self.body("endfor")[0])
            case "set":
                name = self.name()
                self.expect("=")
                return Assign(name, self.expression())
            case "generation":
                return Generation(self.body("endgeneration")[0])
        raise TemplateError(f"Unexpected {keyword}")

    def expression(self) -> Node:
        value = self.binary()
        if not self.accept("if"):
            return value
        test = self.binary()
        return Conditional(
            test, value, self.expression() if self.accept("else") else Constant(None)
        )

    def binary(self, min_precedence: int = 1) -> Node:
        left = (
            Apply("not", (self.binary(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self.postfix()
        )
        while _PRECEDENCE.get(self.tokens[0], 0) >= min_precedence:
            operation = self.tokens.popleft()
            right = self.binary(_PRECEDENCE[operation] + 1)
            left = Apply(operation, (left, right))
        return left

    def postfix(self) -> Node:
        value = self.atom()
        while True:
            if self.accept("."):
                value = Apply("[]", (value, Constant(self.name())))
            elif self.accept("["):
                value = Apply("[]", (value, self.expression_then("]")))
            elif self.accept("|"):
                value = Apply(f"|{self.name()}", (value,))
            else:
                return value

    def atom(self) -> Node:
        if self.accept("("):
            return self.expression_then(")")
        if self.accept("-"):
            return Apply("-", (Constant(0), self.atom()))
        if self.tokens[0][0] in "\"'":
            raw_text = self.tokens.popleft()[1:-1]
            return Constant(
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), raw_text)
            )
        if self.tokens[0].isdecimal():
            return Constant(int(self.tokens.popleft()))
        name = self.name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Variable(name)
