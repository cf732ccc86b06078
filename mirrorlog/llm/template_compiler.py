"""Compile a chat template by folding constants and converting the remaining syntax tree into nested closures."""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from mirrorlog.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Ternary,
    Constant,
    TurnLoop,
    Expression,
    Generation,
    If,
    Name,
    Output,
    ShortCircuit,
    Statement,
    TemplateError,
    parse_template,
)


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


# Allowlist of operators and filters. The `escape` filter is added per template.
_FUNCTIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "[]": lambda *items: items,
    "length": len,
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "replace": str.replace,
    "default": lambda value, fallback: value or fallback,
}


@dataclass
class RenderBuffer:
    """Accumulated output text, with the spans of its generation blocks as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


_Scope = dict[str, object]
_Render = Callable[[_Scope, RenderBuffer], None]
# Takes a turn's role, content and zero-based index, the conversation's turn count, and the output buffer.
TurnRenderer = Callable[[str, str, int, int, RenderBuffer], None]


def make_escaper(control_tokens: Sequence[str]) -> Callable[[str], str]:
    """Return a function that doubles backslashes and inserts one after the first character of each control token."""
    if any(len(token) < 2 or "\\" in token for token in control_tokens):
        raise TemplateError(
            "a control string needs two characters or more, and no backslash"
        )
    pattern = re.compile(
        "|".join(
            [
                r"\\",
                *(
                    f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                    for token in control_tokens
                ),
            ]
        )
    )
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def compile_template(
    source: str,
    control_tokens: Sequence[str] = (),
    **constants: str | int | bool | None,
) -> TurnRenderer:
    """Compile a template into a function that renders a single turn.

    The template must have exactly one top-level `for` loop. Text before it is rendered with the first turn, and text
    after it with the last. The body can read the loop variable's `role` and `content`, and `loop.index`, `index0`,
    `first`, `last` and `length`. Assignments in the body are local to a turn, so turns can be rendered independently.
    The `escape` filter escapes `control_tokens`. Unknown names are rejected at compile time.
    """
    functions = {**_FUNCTIONS, "escape": make_escaper(control_tokens)}
    tree = fold_constants(parse_template(source), constants, functions)
    loop_indices = [
        index for index, statement in enumerate(tree) if isinstance(statement, TurnLoop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over the messages, at its top level"
        )
    loop = tree[loop_indices[0]]

    def build_turn_scope(role: str, content: str, index: int, num_turns: int) -> _Scope:
        return {
            f"{loop.variable}.role": role,
            f"{loop.variable}.content": content,
            "loop.index": index + 1,
            "loop.index0": index,
            "loop.first": index == 0,
            "loop.last": index == num_turns - 1,
            "loop.length": num_turns,
        }

    names = set(constants)
    header = _compile_block(tree[: loop_indices[0]], names, functions)
    body = _compile_block(
        loop.body, names | set(build_turn_scope("", "", 0, 1)), functions
    )
    footer = _compile_block(tree[loop_indices[0] + 1 :], names, functions)
    global_scope = dict(constants)
    header_buffer = RenderBuffer()
    header(global_scope, header_buffer)

    def render_turn(
        role: str, content: str, index: int, num_turns: int, buffer: RenderBuffer
    ) -> None:
        if index == 0:
            buffer.spans += [
                (buffer.length + start, buffer.length + end)
                for start, end in header_buffer.spans
            ]
            buffer.write("".join(header_buffer.pieces))
        body(global_scope | build_turn_scope(role, content, index, num_turns), buffer)
        if index == num_turns - 1:
            footer(dict(global_scope), buffer)

    return render_turn


def fold_constants(
    tree: Block,
    constants: Mapping[str, object],
    functions: Mapping[str, Callable] = _FUNCTIONS,
) -> Block:
    """Evaluate expressions that do not depend on a turn, remove dead branches and merge adjacent text."""

    def fold_expression(node: Expression, bindings: _Scope) -> Expression:
        match node:
            case Name(key) if key in bindings:
                return Constant(bindings[key])
            case Ternary(test, then, otherwise):
                if isinstance(test := fold_expression(test, bindings), Constant):
                    return fold_expression(then if test.value else otherwise, bindings)
                return Ternary(
                    test,
                    fold_expression(then, bindings),
                    fold_expression(otherwise, bindings),
                )
            case ShortCircuit(is_or, left, right):
                if isinstance(left := fold_expression(left, bindings), Constant):
                    return (
                        left
                        if bool(left.value) == is_or
                        else fold_expression(right, bindings)
                    )
                return ShortCircuit(is_or, left, fold_expression(right, bindings))
            case Apply(name, arguments):
                if name not in functions:
                    raise TemplateError(f"unknown filter {name!r}")
                arguments = tuple(
                    fold_expression(argument, bindings) for argument in arguments
                )
                if not all(isinstance(argument, Constant) for argument in arguments):
                    return Apply(name, arguments)
                try:
                    return Constant(
                        functions[name](*(argument.value for argument in arguments))
                    )
                except (TypeError, ZeroDivisionError) as error:
                    raise TemplateError(f"cannot apply {name!r}: {error}") from error
        return node

    def fold_statement(node: Statement, bindings: _Scope) -> Block:
        match node:
            case Output(value):
                return (Output(fold_expression(value, bindings)),)
            case Assign(key, value):
                value = fold_expression(value, bindings)
                bindings.pop(key, None)
                if isinstance(value, Constant):
                    bindings[key] = value.value
                return (Assign(key, value),)
            case If(test, then, otherwise):
                if isinstance(test := fold_expression(test, bindings), Constant):
                    return fold_block(then if test.value else otherwise, bindings)
                else_bindings = dict(bindings)
                branches = fold_block(then, bindings), fold_block(
                    otherwise, else_bindings
                )
                for key in [
                    key
                    for key in bindings
                    if else_bindings.get(key, ...) is not bindings[key]
                ]:
                    del bindings[key]
                return (If(test, *branches),)
            case Generation(body):
                return (Generation(fold_block(body, bindings)),)
            case TurnLoop(variable, body):
                return (TurnLoop(variable, fold_block(body, dict(bindings))),)

    def fold_block(nodes: Block, bindings: _Scope) -> Block:
        folded = []
        for node in [
            statement for node in nodes for statement in fold_statement(node, bindings)
        ]:
            match folded[-1:], node:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(previous))], Output(Constant(value)):
                    folded[-1] = Output(Constant(_to_text(previous) + _to_text(value)))
                case _:
                    folded.append(node)
        return tuple(folded)

    return fold_block(tree, dict(constants))


def _compile_expression(
    node: Expression, names: set[str], functions: Mapping[str, Callable]
) -> Callable[[_Scope], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(key):
            if key not in names:
                raise TemplateError(f"unknown name {key!r}")
            return lambda scope: scope.get(key)
        case Ternary():
            test, then, otherwise = (
                _compile_expression(child, names, functions)
                for child in (node.test, node.then, node.otherwise)
            )
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case ShortCircuit(is_or):
            left = _compile_expression(node.left, names, functions)
            right = _compile_expression(node.right, names, functions)
            return lambda scope: (
                value if bool(value := left(scope)) == is_or else right(scope)
            )
        case Apply():
            function = functions[node.function]
            arguments = [
                _compile_expression(argument, names, functions)
                for argument in node.arguments
            ]
            return lambda scope: function(*[argument(scope) for argument in arguments])


def _compile_statement(
    node: Statement,
    names: set[str],
    functions: Mapping[str, Callable],
    generating: bool,
) -> _Render:
    match node:
        case Output():
            value = _compile_expression(node.value, names, functions)
            return lambda scope, buffer: buffer.write(_to_text(value(scope)))
        case Assign(key):
            value = _compile_expression(node.value, names, functions)
            names.add(key)
            return lambda scope, buffer: scope.update({key: value(scope)})
        case If():
            test = _compile_expression(node.test, names, functions)
            then, otherwise = (
                _compile_block(branch, names, functions, generating)
                for branch in (node.then, node.otherwise)
            )
            return lambda scope, buffer: (then if test(scope) else otherwise)(
                scope, buffer
            )
        case Generation() if not generating:
            body = _compile_block(node.body, names, functions, generating=True)

            def render_generation(scope: _Scope, buffer: RenderBuffer) -> None:
                start = buffer.length
                body(scope, buffer)
                buffer.spans.append((start, buffer.length))

            return render_generation
    raise TemplateError("loops and generation blocks cannot be nested")


def _compile_block(
    nodes: Block,
    names: set[str],
    functions: Mapping[str, Callable],
    generating: bool = False,
) -> _Render:
    renderers = [
        _compile_statement(node, names, functions, generating) for node in nodes
    ]

    def render(scope: _Scope, buffer: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, buffer)

    return render
