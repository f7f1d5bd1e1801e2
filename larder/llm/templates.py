"""A sandboxed language for chat templates, compiled to Python closures.

    {{ expression }}                                    outputs a value
    {% for message in messages %} ... {% endfor %}      required exactly once, at the top level
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}            marks text that the model is trained to produce
    {# comment #}

A minus sign inside a tag delimiter strips the whitespace on that side. Expressions can use literals, the constants
passed to the compiler, a message's ``role`` and ``text`` (or ``content``), and the loop's ``first``, ``last``,
``index``, ``index0`` and ``length``. Fields are accessed as ``message.role`` or ``message["role"]``. The supported
operations are ``+``, ``-``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if b else c`` and calls to
the functions passed to the compiler, written ``trim(a)`` or ``a | trim``. All other syntax is rejected and ``eval``
is never used, so a template cannot access arbitrary objects, and render time is linear in the conversation length.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

_STRING = r""""(?:\\.|[^"\\])*+"|'(?:\\.|[^'\\])*+'"""
_TAG = re.compile(
    r"\{(?P<kind>[{%])(?P<left>-?)(?P<code>(?:"
    + _STRING
    + r"""|[^"'])*?)(?P<right>-?)[%}]\}|\{\#.*?\#\}""",
    re.DOTALL,
)
# Filters have higher precedence than addition, like Python's ``@``, so swap ``|`` and ``@`` outside string literals.
_STRING_OR_OPERATOR = re.compile(_STRING + "|[|@]", re.DOTALL)
_OPERATOR_SWAPS = {"|": "@", "@": "|"}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda a, b: operator.index(a) % operator.index(b),
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}
_LOOP_FIELDS = {
    "first": lambda state: state.index == 0,
    "last": lambda state: state.index == state.length - 1,
    "index": lambda state: state.index + 1,
    "index0": lambda state: state.index,
    "length": lambda state: state.length,
}
_MESSAGE_FIELDS = {
    "role": lambda state: state.message[0],
    "text": lambda state: state.message[1],
}
_MESSAGE_FIELDS["content"] = _MESSAGE_FIELDS["text"]
_LITERALS = {"true": True, "false": False}
FUNCTIONS = {"lower": str.lower, "upper": str.upper, "trim": str.strip}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(slots=True)
class RenderState:
    """State for rendering consecutive ``messages`` from a conversation of ``length`` turns."""

    messages: Sequence[tuple[str, str]]
    index: int
    length: int
    message: tuple[str, str] | None = None
    parts: list[str] = field(default_factory=list)
    size: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


class Node(NamedTuple):
    """A syntax tree node. ``value`` holds the literal for a constant, or the function for a field or call."""

    kind: str
    children: tuple["Node", ...] = ()
    value: object = None


def compile_template(
    source: str,
    constants: Mapping[str, object] | None = None,
    functions: Mapping[str, Callable] | None = None,
) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Compile to ``render(messages, index=0, length=None)``, which returns the text and its generation spans.

    Messages are (role, text) pairs. Pass ``index`` and ``length`` to render a slice of a longer conversation; the
    rendered slices concatenate to the full text. Spans are (start, end) offsets in code points.
    """
    render_root = _compile_node(
        fold_constants(
            parse(source, constants or {}, FUNCTIONS | dict(functions or {}))
        )
    )

    def render(
        messages: Sequence[tuple[str, str]], index: int = 0, length: int | None = None
    ):
        state = RenderState(
            messages, index, len(messages) if length is None else length
        )
        render_root(state)
        return "".join(state.parts), state.generated

    return render


def parse(
    source: str, constants: Mapping[str, object], functions: Mapping[str, Callable]
) -> Node:
    """Parse a template into a conversation node with three children: prefix, message loop body and suffix."""
    parser = _Parser(_tokenize(source), _LITERALS | dict(constants), functions)
    prefix, (_, header) = parser.sequence("for")
    if not (loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", header)):
        raise TemplateError(f"a loop must be over messages, not {header!r}")
    parser.records = {"loop": _LOOP_FIELDS, loop_match[1]: _MESSAGE_FIELDS}
    loop_body, _ = parser.sequence("endfor")
    parser.records = {}
    suffix, _ = parser.sequence("end of template")
    return Node("conversation", (prefix, loop_body, suffix))


def fold_constants(node: Node) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text nodes."""
    children = tuple(map(fold_constants, node.children))
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        try:
            return Node(
                "constant", value=node.value(*(child.value for child in children))
            )
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(str(error)) from error
    if node.kind in ("if", "and", "or") and children[0].kind == "constant":
        true_idx, false_idx = {"if": (1, 2), "and": (1, 0), "or": (0, 1)}[node.kind]
        return children[true_idx if children[0].value else false_idx]
    if node.kind == "write" and children[0].kind == "constant":
        return Node("text", value=str(children[0].value))
    if node.kind == "sequence":
        statements = []
        for stmt in (
            stmt
            for child in children
            for stmt in (child.children if child.kind == "sequence" else [child])
        ):
            if statements and stmt.kind == statements[-1].kind == "text":
                stmt = Node("text", value=statements.pop().value + stmt.value)
            statements.append(stmt)
        children = tuple(statements)
    return node._replace(children=children)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, content) tokens. Plain text and ``{{ }}`` use keywords that cannot collide with a tag's."""
    position, strip_leading = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text[:60]!r}")
        text = text.lstrip() if strip_leading else text
        if text := text.rstrip() if tag and tag["left"] else text:
            yield "plain text", text
        if tag is None:
            yield "end of template", ""
            return
        if tag["kind"] == "{":
            yield "an expression", tag["code"]
        elif tag["kind"] == "%":
            yield re.fullmatch(r"(\w*)\s*(.*)", tag["code"].strip(), re.DOTALL).groups()
        position = tag.end()
        strip_leading = bool(tag["right"])


def _swap_operators(code: str) -> str:
    return _STRING_OR_OPERATOR.sub(
        lambda match: _OPERATOR_SWAPS.get(match[0], match[0]), code
    )


@dataclass
class _Parser:
    tokens: Iterator[tuple[str, str]]
    constants: Mapping[str, object]
    functions: Mapping[str, Callable]
    records: Mapping[str, Mapping[str, Callable]] = field(default_factory=dict)

    def sequence(self, *terminators: str) -> tuple[Node, tuple[str, str]]:
        """Parse statements until one of ``terminators``. Return the sequence node and the terminating token."""
        statements = []
        while (token := next(self.tokens))[0] not in terminators:
            match token:
                case "plain text", text:
                    statements.append(Node("text", value=text))
                case "an expression", code:
                    statements.append(Node("write", (self._expression(code),)))
                case "if", code:
                    statements.append(self._choice(code))
                case "generation", "":
                    statements.append(
                        Node("generation", (self.sequence("endgeneration")[0],))
                    )
                case keyword, _:
                    raise TemplateError(
                        f"expected {' or '.join(terminators)}, found {keyword}"
                    )
        return Node("sequence", tuple(statements)), token

    def _choice(self, code: str) -> Node:
        test = self._expression(code)
        body, (terminator, code) = self.sequence("elif", "else", "endif")
        if terminator == "elif":
            return Node("if", (test, body, self._choice(code)))
        return Node(
            "if",
            (
                test,
                body,
                self.sequence("endif")[0] if terminator == "else" else Node("sequence"),
            ),
        )

    def _expression(self, code: str) -> Node:
        try:
            return self._convert(
                ast.parse(_swap_operators(code.strip()), mode="eval").body
            )
        except SyntaxError as error:
            raise TemplateError(f"cannot parse {code!r}") from error

    def _convert(self, tree: ast.expr) -> Node:
        def make_node(
            kind: str, operands: Sequence[ast.expr], value: object = None
        ) -> Node:
            return Node(kind, tuple(map(self._convert, operands)), value)

        match tree:
            case ast.Constant(str() | int() as value):
                return Node("constant", value=value)
            case ast.Name(name) if name in self.constants:
                return Node("constant", value=self.constants[name])
            case ast.Attribute(
                ast.Name(name), attribute
            ) if attribute in self.records.get(name, ()):
                return Node("field", value=self.records[name][attribute])
            case ast.Subscript(record, ast.Constant(str() as attribute)):
                return self._convert(ast.Attribute(record, attribute))
            case ast.BinOp(argument, ast.MatMult(), ast.Name(name)) if (
                name in self.functions
            ):
                return make_node("call", [argument], self.functions[name])
            case ast.Call(ast.Name(name), arguments, []) if name in self.functions:
                return make_node("call", arguments, self.functions[name])
            case ast.List(items) | ast.Tuple(items):
                return make_node("call", items, lambda *values: values)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return make_node("call", [operand], _OPERATORS[type(op)])
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return make_node("call", [left, right], _OPERATORS[type(op)])
            case ast.BoolOp(op, [first, *rest]):
                second = ast.BoolOp(op, rest) if len(rest) > 1 else rest[0]
                return make_node(
                    "and" if isinstance(op, ast.And) else "or", [first, second]
                )
            case ast.IfExp(test, body, orelse):
                return make_node("if", [test, body, orelse])
        raise TemplateError(
            f"{_swap_operators(ast.unparse(tree))!r} is not allowed here"
        )


def _compile_node(node: Node) -> Callable[[RenderState], object]:
    """Compile a node to a closure that evaluates or renders it."""
    value = node.value
    match node.kind, [_compile_node(child) for child in node.children]:
        case "constant", _:
            return lambda state: value
        case "field", _:
            return value
        case "call", operands:
            return lambda state: value(*[operand(state) for operand in operands])
        case "and", [left, right]:
            return lambda state: left(state) and right(state)
        case "or", [left, right]:
            return lambda state: left(state) or right(state)
        case "if", [test, body, orelse]:
            return lambda state: body(state) if test(state) else orelse(state)
        case "text", _:
            return lambda state: _write(state, value)
        case "write", [expression]:
            return lambda state: _write(state, str(expression(state)))
        case "sequence", statements:
            return lambda state: [stmt(state) for stmt in statements]
        case "generation", [body]:
            return lambda state: _render_generation_block(state, body)
        case "conversation", [prefix, loop_body, suffix]:
            return lambda state: _render_conversation(state, prefix, loop_body, suffix)
    raise TemplateError(f"unknown node {node.kind}")


def _write(state: RenderState, text: str) -> None:
    state.parts.append(text)
    state.size += len(text)


def _render_generation_block(state: RenderState, body: Callable) -> None:
    start = state.size
    num_prior_spans = len(state.generated)
    body(state)
    state.generated[num_prior_spans:] = [(start, state.size)]


def _render_conversation(
    state: RenderState, prefix: Callable, loop_body: Callable, suffix: Callable
) -> None:
    if state.index == 0:
        prefix(state)
    for message in state.messages:
        state.message = message
        loop_body(state)
        state.index += 1
    if state.index == state.length:
        suffix(state)
