"""Parse chat templates into an abstract syntax tree (AST).

The language is a small Jinja-like dialect. Literal text is output verbatim, and these tags are supported::

    {{ expression }}                          {# comment #}
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}  marks the training target
    {% for message in messages %} ... {% endfor %}

A ``-`` just inside a tag delimiter strips the whitespace on that side. The loop must appear once, at the top level.
Expressions support strings, integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[b]``, ``a if b else c``, the
operators in ``OPERATOR_PRECEDENCE``, and function calls, written ``f(a, b)`` or ``a | f(b)``.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

# Ordered from lowest to highest precedence.
OPERATOR_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("%",),
)

_STRING = r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*\'"""
_TAG = re.compile(
    rf"(?s)\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}}"
)
_TOKEN = re.compile(rf"(?sa){_STRING}|not in\b|\w+|[=!<>]=|\S")
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Call(NamedTuple):
    function: str
    arguments: list


class Conditional(NamedTuple):
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


class Output(NamedTuple):
    value: "Expression"


class Assign(NamedTuple):
    name: str
    value: "Expression"


class IfStatement(NamedTuple):
    test: "Expression"
    then: list
    otherwise: list


class GenerationBlock(NamedTuple):
    body: list


Expression = Constant | Name | Call | Conditional
Statement = Output | Assign | IfStatement | GenerationBlock


class TemplateAst(NamedTuple):
    """The statements before, inside and after the message loop. ``item`` is the name of the loop variable."""

    head: list[Statement]
    item: str
    body: list[Statement]
    tail: list[Statement]


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, code: str):
        self._code = code.strip()
        self._tokens = deque([*_TOKEN.findall(code), ""])

    def take(self, *candidates: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in candidates else None

    def error(self, expected: str) -> TemplateError:
        return TemplateError(
            f"Expected {expected} but found {self._tokens[0] or 'no more'!r} in {self._code!r}."
        )

    def expect(self, *tokens: str) -> None:
        """Consume ``tokens`` in order or raise ``TemplateError``. An empty string matches the end of the tag."""
        for token in tokens:
            if self.take(token) is None:
                raise self.error(repr(token or "no more"))

    def name(self) -> str:
        if not self._tokens[0].isidentifier():
            raise self.error("a name or a value")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.expect("")
        return value

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self.take("if"):
            return value
        return Conditional(
            self._operation(0),
            value,
            self._expression() if self.take("else") else Constant(None),
        )

    def _operation(self, level: int) -> Expression:
        if level == len(OPERATOR_PRECEDENCE):
            return self._operand()
        if OPERATOR_PRECEDENCE[level] == ("not",):
            return (
                Call("not", [self._operation(level)])
                if self.take("not")
                else self._operation(level + 1)
            )
        left = self._operation(level + 1)
        while operator := self.take(*OPERATOR_PRECEDENCE[level]):
            right = self._operation(level + 1)
            short_circuit = {
                "and": Conditional(left, right, left),
                "or": Conditional(left, left, right),
            }
            left = short_circuit.get(operator, Call(operator, [left, right]))
        return left

    def _operand(self) -> Expression:
        value = self._atom()
        while operator := self.take(".", "[", "|"):
            if operator == "|":
                value = Call(
                    self.name(), [value, *(self._items(")") if self.take("(") else [])]
                )
            else:
                value = Call(
                    "[]",
                    [
                        value,
                        *(
                            self._items("]")
                            if operator == "["
                            else [Constant(self.name())]
                        ),
                    ],
                )
        return value

    def _atom(self) -> Expression:
        token = self._tokens[0]
        if re.fullmatch(f"(?s){_STRING}", token):
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda m: _ESCAPES.get(m[1], m[1]),
                    self.take(token)[1:-1],
                )
            )
        if token.isdecimal():
            return Constant(int(self.take(token)))
        if self.take(*_LITERALS):
            return Constant(_LITERALS[token])
        if self.take("["):
            return Call("list", self._items("]"))
        if self.take("("):
            value = self._expression()
            self.expect(")")
            return value
        name = self.name()
        return Call(name, self._items(")")) if self.take("(") else Name(name)

    def _items(self, closing_bracket: str) -> list[Expression]:
        items = []
        while not self.take(closing_bracket):
            if items:
                self.expect(",")
            items.append(self._expression())
        return items


def _tokenize_template(source: str) -> Iterator[Output | _TagParser]:
    """Yield an ``Output`` for each literal text segment and ``{{ }}`` tag, and a parser for each ``{% %}`` tag."""
    tags = _TAG.findall(source)
    for previous_tag, text, tag in zip(["", *tags], _TAG.split(source), [*tags, ""]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield Output(Constant(text.rstrip() if tag[2:3] == "-" else text))
        parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            yield Output(parser.last_expression())
        elif tag.startswith("{%"):
            yield parser


def _block(
    segments: Iterator[Output | _TagParser], *terminators: str
) -> tuple[list[Statement], str | None, _TagParser | None]:
    """Parse up to a tag starting with one of ``terminators``. Return the statements, terminator and tag parser."""
    statements = []
    for segment in segments:
        if isinstance(segment, Output):
            statements.append(segment)
        elif terminator := segment.take(*terminators):
            return statements, terminator, segment
        elif segment.take("if"):
            statements.append(_parse_if(segment, segments))
        elif segment.take("generation"):
            statements.append(
                GenerationBlock(
                    _parse_enclosed_block(segment, segments, "endgeneration")
                )
            )
        elif segment.take("set"):
            name = segment.name()
            segment.expect("=")
            statements.append(Assign(name, segment.last_expression()))
        else:
            raise segment.error(" or ".join(["if", "set", "generation", *terminators]))
    if terminators:
        raise TemplateError(f"The template ends without {terminators[-1]!r}.")
    return statements, None, None


def _parse_enclosed_block(
    opening_tag: _TagParser, segments: Iterator[Output | _TagParser], terminator: str
) -> list[Statement]:
    opening_tag.expect("")
    statements, _, closing_tag = _block(segments, terminator)
    closing_tag.expect("")
    return statements


def _parse_if(
    opening_tag: _TagParser, segments: Iterator[Output | _TagParser]
) -> IfStatement:
    test = opening_tag.last_expression()
    then, terminator, tag = _block(segments, "elif", "else", "endif")
    if terminator == "elif":
        return IfStatement(test, then, [_parse_if(tag, segments)])
    if terminator == "else":
        return IfStatement(test, then, _parse_enclosed_block(tag, segments, "endif"))
    tag.expect("")
    return IfStatement(test, then, [])


def parse(source: str) -> TemplateAst:
    segments = _tokenize_template(source)
    head, _, loop_tag = _block(segments, "for")
    loop_variable = loop_tag.name()
    loop_tag.expect("in", "messages")
    return TemplateAst(
        head,
        loop_variable,
        _parse_enclosed_block(loop_tag, segments, "endfor"),
        _block(segments)[0],
    )
