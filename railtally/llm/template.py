"""Chat template compiler: parse the source, fold constants and compile the AST to closures.

Templates are sandboxed by construction. Values are limited to strings, numbers, lists and mappings,
`a.b` is a key lookup that never accesses a Python attribute, and nothing is passed to `eval`.
"""

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from railtally.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Generation,
    Loop,
    Node,
    Output,
    TemplateError,
    Variable,
    parse,
)

_MESSAGES = Variable("messages")


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, list) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


_OPERATIONS = {
    "[]": _get_item,
    "and": lambda left, right: left and right,
    "or": lambda left, right: left or right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the `spans` of generation blocks, as code point offsets."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0


class Template:
    """A compiled template with access to its `constants` and the `messages` list.

    It is `divisible` if its only use of `messages` is a single top-level loop. Loop iterations are
    independent, so chunks of a conversation can then be rendered separately and concatenated.
    """

    def __init__(self, source: str, constants: Mapping[str, object]):
        tree = parse(source)
        for node in _walk(tree):
            if isinstance(node, Apply) and node.operation not in _OPERATIONS:
                raise TemplateError(f"Unknown filter {node.operation}")
            if isinstance(node, Assign | Loop) and node.name in {
                *constants,
                _MESSAGES.name,
            }:
                raise TemplateError(f"{node.name} cannot be assigned")
        self.tree = fold_constants(tree, constants)
        nodes = self.tree.statements
        loop_indices = [
            i
            for i, node in enumerate(nodes)
            if getattr(node, "items", None) == _MESSAGES
        ]
        self.divisible = (
            len(loop_indices) == 1 == list(_walk(self.tree)).count(_MESSAGES)
        )
        start, stop = (
            (loop_indices[0], loop_indices[0] + 1)
            if self.divisible
            else (0, len(nodes))
        )
        self._head, self._body, self._tail = (
            _compile_node(Block(statements))
            for statements in (nodes[:start], nodes[start:stop], nodes[stop:])
        )

    def render(
        self, messages: list[dict], n_before: int = 0, n_after: int = 0
    ) -> RenderBuffer:
        """Render a conversation, or a chunk with `n_before` and `n_after` messages around it."""
        scope = {_MESSAGES.name: messages, _MESSAGES: (n_before, n_after)}
        out = RenderBuffer()
        self._head(scope, RenderBuffer() if n_before else out)
        self._body(scope, out)
        self._tail(scope, RenderBuffer() if n_after else out)
        return out


def fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    match node:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Apply("and" | "or" as operation, (left, right)):
            match fold_constants(left, constants):
                case Constant(value) as constant:
                    return (
                        constant
                        if bool(value) == (operation == "or")
                        else fold_constants(right, constants)
                    )
                case folded_left:
                    return Apply(
                        operation, (folded_left, fold_constants(right, constants))
                    )
        case Apply(operation, operands):
            operands = tuple(fold_constants(operand, constants) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    _OPERATIONS[operation](*(operand.value for operand in operands))
                )
            return Apply(operation, operands)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold_constants(test, constants), Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return Conditional(
                test,
                fold_constants(then, constants),
                fold_constants(otherwise, constants),
            )
        case Output(value):
            return Output(fold_constants(value, constants))
        case Assign(name, value):
            return Assign(name, fold_constants(value, constants))
        case Loop(name, items, body):
            return Loop(
                name, fold_constants(items, constants), fold_constants(body, constants)
            )
        case Generation(body):
            return Generation(fold_constants(body, constants))
        case Block(statements):
            return _merge_adjacent_text(
                [fold_constants(statement, constants) for statement in statements]
            )
    return node


def _merge_adjacent_text(statements: list[Node]) -> Block:
    merged = []
    for node in statements:
        for statement in node.statements if isinstance(node, Block) else [node]:
            match merged[-1:], statement:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(previous))], Output(Constant(current)):
                    merged[-1] = Output(
                        Constant(_to_text(previous) + _to_text(current))
                    )
                case _:
                    merged.append(statement)
    return Block(tuple(merged))


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for value in vars(node).values():
        for child in value if isinstance(value, tuple) else [value]:
            if isinstance(child, Node):
                yield from _walk(child)


def _compile_node(node: Node) -> Callable[[dict, RenderBuffer], object]:
    """Compile a node to a closure that evaluates it in a scope or writes its output."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            return lambda scope, out: scope.get(name)
        case Apply(operation, (operand,)):
            function, eval_operand = _OPERATIONS[operation], _compile_node(operand)
            return lambda scope, out: function(eval_operand(scope, out))
        case Apply(operation, operands):
            function, (left, right) = _OPERATIONS[operation], map(
                _compile_node, operands
            )
            if operation == "and":
                return lambda scope, out: left(scope, out) and right(scope, out)
            if operation == "or":
                return lambda scope, out: left(scope, out) or right(scope, out)
            return lambda scope, out: function(left(scope, out), right(scope, out))
        case Conditional():
            test, then, otherwise = map(
                _compile_node, (node.test, node.then, node.otherwise)
            )
            return lambda scope, out: (then if test(scope, out) else otherwise)(
                scope, out
            )
        case Output():
            return _compile_output(_compile_node(node.value))
        case Assign(name):
            value = _compile_node(node.value)
            return lambda scope, out: scope.update({name: value(scope, out)})
        case Loop():
            return _compile_loop(node)
        case Generation():
            return _compile_generation(_compile_node(node.body))
        case Block():
            steps = [_compile_node(statement) for statement in node.statements]
            return lambda scope, out: [step(scope, out) for step in steps]


def _compile_output(eval_value: Callable) -> Callable:
    def render_output(scope: dict, out: RenderBuffer) -> None:
        out.parts.append(_to_text(eval_value(scope, out)))
        out.length += len(out.parts[-1])

    return render_output


def _compile_loop(node: Loop) -> Callable:
    items = _compile_node(node.items)
    body = _compile_node(node.body)
    is_message_loop = node.items == _MESSAGES

    def render_loop(scope: dict, out: RenderBuffer) -> None:
        values = items(scope, out) or []
        n_before, n_after = scope[_MESSAGES] if is_message_loop else (0, 0)
        length = n_before + len(values) + n_after
        for index, value in enumerate(values, n_before):
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == length - 1,
                "length": length,
            }
            body({**scope, "loop": loop, node.name: value}, out)

    return render_loop


def _compile_generation(body: Callable) -> Callable:
    def render_generation(scope: dict, out: RenderBuffer) -> None:
        start, n_prior_spans = out.length, len(out.spans)
        body(scope, out)
        out.spans[n_prior_spans:] = [(start, out.length)]

    return render_generation
