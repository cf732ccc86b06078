"""Syntax tree and parser for chat templates.

The language is a small subset of the Jinja syntax used by published chat templates:

    text   {{ expression }}   {# comment #}   {% set name = expression %}
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}   {% generation %} ... {% endgeneration %}

A `-` just inside a tag delimiter strips whitespace on that side. Expressions support strings, integers, `true`,
`false`, `none`, lists, names, `a if b else c`, the operators below and `value | filter(arguments)`.

The language is sandboxed by construction: a dotted name such as `message.role` is a single key, there are no calls,
imports or attribute lookups, and the only loop iterates once over the turns.
"""

import re
from collections import deque
from dataclasses import dataclass

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_CODE = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(rf"(\{{\{{{_CODE}\}}\}}|\{{%{_CODE}%\}}|\{{#.*?#\}})", re.DOTALL)
_NAME = re.compile(r"[A-Za-z]\w*(?:\.[A-Za-z]\w*)?")
_TOKEN = re.compile(rf"{_STRING}|{_NAME.pattern}|[0-9]+|[=!<>]=|\S", re.DOTALL)
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
_ESCAPE_SEQUENCES = {"n": "\n", "t": "\t", "r": "\r"}
# Ordered from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    key: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its arguments."""

    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Ternary:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class ShortCircuit:
    """Logical `or` if `decisive` is true, else `and`. Evaluates to `left` if `bool(left) == decisive`, else `right`."""

    decisive: bool
    left: "Expression"
    right: "Expression"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    key: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Generation:
    """A block whose output is marked as a training target for the model."""

    body: "Block"


@dataclass(frozen=True)
class TurnLoop:
    variable: str
    body: "Block"


Expression = Constant | Name | Apply | Ternary | ShortCircuit
Statement = Output | Assign | If | Generation | TurnLoop
Block = tuple[Statement, ...]


def parse_template(source: str) -> Block:
    segments = _TAG.split(source)
    for index in range(1, len(segments), 2):
        if segments[index][2] == "-":
            segments[index - 1] = segments[index - 1].rstrip()
        if segments[index][-3] == "-":
            segments[index + 1] = segments[index + 1].lstrip()
    return _parse_block(deque(segments))[0]


def _parse_block(
    segments: deque[str], *end_keywords: str
) -> tuple[Block, "_Tokens | None"]:
    """Parse text and tags until a tag starts with one of `end_keywords`. Return the block and that tag's tokens."""
    statements = []
    while True:
        text = segments.popleft()
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        statements.append(Output(Constant(text)))
        if not segments:
            if end_keywords:
                raise TemplateError(f"{end_keywords[-1]} is missing")
            return tuple(statements), None
        tag = segments.popleft()
        if tag.startswith("{#"):
            continue
        tokens = _Tokens(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{%") and tokens.peek() in end_keywords:
            return tuple(statements), tokens
        statements.append(
            _parse_statement(tokens, segments)
            if tag.startswith("{%")
            else Output(tokens.expression())
        )
        tokens.expect("")


def _parse_statement(tokens: "_Tokens", segments: deque[str]) -> Statement:
    match keyword := tokens.next():
        case "set":
            key = tokens.name()
            tokens.expect("=")
            return Assign(key, tokens.expression())
        case "if":
            return _parse_conditional(tokens, segments)
        case "for":
            variable = tokens.name()
            tokens.expect("in", "messages")
            return TurnLoop(variable, _parse_block(segments, "endfor")[0])
        case "generation":
            return Generation(_parse_block(segments, "endgeneration")[0])
    raise TemplateError(f"unknown statement {keyword!r}")


def _parse_conditional(tokens: "_Tokens", segments: deque[str]) -> If:
    test = tokens.expression()
    tokens.expect("")
    then, end_tokens = _parse_block(segments, "elif", "else", "endif")
    if end_tokens.accept("elif"):
        return If(test, then, (_parse_conditional(end_tokens, segments),))
    otherwise = (
        _parse_block(segments, "endif")[0] if end_tokens.next() == "else" else ()
    )
    end_tokens.expect("")
    return If(test, then, otherwise)


class _Tokens:
    """Token stream and recursive descent parser for one tag. An empty token marks the end of input."""

    def __init__(self, code: str) -> None:
        self._code = code
        self._tokens = deque(_TOKEN.findall(code))

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def next(self) -> str:
        return self._tokens.popleft() if self._tokens else ""

    def accept(self, *expected: str) -> str | None:
        return self.next() if self.peek() in expected else None

    def expect(self, *sequence: str) -> None:
        for expected in sequence:
            if (token := self.next()) != expected:
                raise TemplateError(
                    f"expected {expected or 'the end'!r} but found {token!r} in {self._code!r}"
                )

    def name(self) -> str:
        if not _NAME.fullmatch(token := self.next()):
            raise TemplateError(f"unexpected {token or 'end'!r} in {self._code!r}")
        return token

    def expression(self) -> Expression:
        value = self._operation(0)
        if not self.accept("if"):
            return value
        test = self._operation(0)
        return Ternary(
            test, value, self.expression() if self.accept("else") else Constant(None)
        )

    def _operation(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._filtered()
        if _PRECEDENCE_LEVELS[level] == ("not",):
            return (
                Apply("not", (self._operation(level),))
                if self.accept("not")
                else self._operation(level + 1)
            )
        left = self._operation(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                self.expect("in")
                operator = "not in"
            right = self._operation(level + 1)
            is_logical = operator in ("and", "or")
            left = (
                ShortCircuit(operator == "or", left, right)
                if is_logical
                else Apply(operator, (left, right))
            )
        return left

    def _filtered(self) -> Expression:
        value = self._atom()
        while self.accept("|"):
            value = Apply(
                self.name(), (value, *(self._listed(")") if self.accept("(") else ()))
            )
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            inner = self.expression()
            self.expect(")")
            return inner
        if self.accept("["):
            return Apply("[]", self._listed("]"))
        if self.peek().startswith(("'", '"')):
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda match: _ESCAPE_SEQUENCES.get(match[1], match[1]),
                    self.next()[1:-1],
                )
            )
        if self.peek().isdecimal():
            return Constant(int(self.next()))
        key = self.name()
        if self.accept("["):
            key += "." + self.next().strip("'\"")
            self.expect("]")
        return Constant(_KEYWORD_VALUES[key]) if key in _KEYWORD_VALUES else Name(key)

    def _listed(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self.expression())
        return tuple(items)
