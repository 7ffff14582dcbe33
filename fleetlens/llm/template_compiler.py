"""Compile a chat template: validate it, apply constant folding, and convert the resulting AST into Python closures.

Inside the loop a template can access the message (``role`` and ``content``) and ``loop`` (``index``, ``index0``,
``first``, ``last`` and ``length``). Variables set in the loop are scoped to one iteration, so any slice of a
conversation can be rendered independently.

Templates are untrusted input. They are never passed to ``eval``, can call only ``FUNCTIONS``, and ``a.b`` is a key
lookup, never attribute access. There is no recursion, repetition or second loop, so rendering always terminates.
"""

import inspect
import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from fleetlens.llm.markers import make_escaper
from fleetlens.llm.template_syntax import (
    Assign,
    IfStatement,
    Call,
    Conditional,
    Constant,
    Expression,
    GenerationBlock,
    Name,
    Statement,
    TemplateError,
    TemplateAst,
    Output,
    parse,
)


class ConversationRejectedError(Exception):
    """Raised when a template rejects a conversation by calling ``raise_exception``."""


def _raise_rejection(reason: object):
    raise ConversationRejectedError(reason)


def _text(value: object) -> str:
    return "" if value is None else str(value)


FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "not": operator.not_,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _text(left) + _text(right),
    "in": lambda item, items: item in items,
    "not in": lambda item, items: item not in items,
    "[]": lambda items, key: items.get(key) if isinstance(items, dict) else items[key],
    "list": lambda *items: list(items),
    "length": len,
    "trim": lambda value: _text(value).strip(),
    "lower": lambda value: _text(value).lower(),
    "upper": lambda value: _text(value).upper(),
    "capitalize": lambda value: _text(value).capitalize(),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "raise_exception": _raise_rejection,
}
_EVALUATION_ERRORS = (TypeError, IndexError, ZeroDivisionError)

# During constant folding, each name in scope maps to a constant, or to itself if its value depends on the conversation.
KnownBindings = dict[str, Constant | Name]
Functions = Mapping[str, Callable]


def _fold_call(
    name: str, arguments: list[Expression], functions: Functions
) -> Expression:
    if name not in functions:
        raise TemplateError(f"There is no function {name!r}.")
    try:
        inspect.signature(functions[name]).bind(*arguments)
        if functions[name] is not _raise_rejection and all(
            isinstance(argument, Constant) for argument in arguments
        ):
            return Constant(
                functions[name](*(argument.value for argument in arguments))
            )
    except _EVALUATION_ERRORS as error:
        raise TemplateError(f"{name!r} is misused: {error}.") from error
    return Call(name, arguments)


def _fold(
    node: Expression, bindings: KnownBindings, functions: Functions
) -> Expression:
    match node:
        case Name(name) if name not in bindings:
            raise TemplateError(f"{name!r} is not defined here.")
        case Name(name):
            return bindings[name]
        case Call(name, arguments):
            return _fold_call(
                name,
                [_fold(argument, bindings, functions) for argument in arguments],
                functions,
            )
        case Conditional(test, then, otherwise):
            test = _fold(test, bindings, functions)
            if isinstance(test, Constant):
                return _fold(then if test.value else otherwise, bindings, functions)
            return Conditional(
                test,
                _fold(then, bindings, functions),
                _fold(otherwise, bindings, functions),
            )
    return node


def _append_statement(block: list[Statement], statement: Statement) -> None:
    """Append a statement, splitting ``~`` concatenations into separate outputs and merging adjacent constants."""
    match block[-1:], statement:
        case _, Output(Call("~", operands)):
            for operand in operands:
                _append_statement(block, Output(operand))
        case [Output(Constant(previous))], Output(Constant(value)):
            block[-1] = Output(Constant(_text(previous) + _text(value)))
        case _, Output(Constant(None | "")):
            pass
        case _:
            block.append(statement)


def _fold_statement(
    node: Statement, bindings: KnownBindings, functions: Functions
) -> list[Statement]:
    match node:
        case Output(value):
            return [Output(_fold(value, bindings, functions))]
        case GenerationBlock(body):
            return [GenerationBlock(_fold_block(body, bindings, functions))]
        case Assign(name, value):
            value = _fold(value, bindings, functions)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return [Assign(name, value)]
    test = _fold(node.test, bindings, functions)
    if isinstance(test, Constant):
        return _fold_block(
            node.then if test.value else node.otherwise, bindings, functions
        )
    then_env = dict(bindings)
    else_env = dict(bindings)
    branch = IfStatement(
        test,
        _fold_block(node.then, then_env, functions),
        _fold_block(node.otherwise, else_env, functions),
    )
    bindings.update(
        {
            name: (
                then_env[name]
                if then_env.get(name) is else_env.get(name)
                else Name(name)
            )
            for name in then_env | else_env
        }
    )
    return [branch]


def _fold_block(
    statements: list[Statement], bindings: KnownBindings, functions: Functions
) -> list[Statement]:
    """Return the statements with constants folded and dead branches removed. Updates ``bindings`` in place."""
    block = []
    for statement in statements:
        for folded in _fold_statement(statement, bindings, functions):
            _append_statement(block, folded)
    return block


@dataclass
class RenderBuffer:
    """Accumulated output text, with the ``spans`` enclosed by generation markers as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


RenderStep = Callable[[dict, RenderBuffer], None]


def _compile_expression(
    node: Expression, functions: Functions
) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Call(name, arguments):
            function = functions[name]
            evaluators = [
                _compile_expression(argument, functions) for argument in arguments
            ]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
    test, then, otherwise = (_compile_expression(child, functions) for child in node)
    return lambda scope: then(scope) if test(scope) else otherwise(scope)


def _step(node: Statement, functions: Functions) -> RenderStep:
    match node:
        case Output(value):
            evaluate = _compile_expression(value, functions)
            return lambda scope, out: out.write(_text(evaluate(scope)))
        case Assign(name, value):
            evaluate = _compile_expression(value, functions)
            return lambda scope, out: scope.update({name: evaluate(scope)})
        case IfStatement(test, then, otherwise):
            condition = _compile_expression(test, functions)
            then_step = _compile_statements(then, functions)
            else_step = _compile_statements(otherwise, functions)
            return lambda scope, out: (then_step if condition(scope) else else_step)(
                scope, out
            )
    body = _compile_statements(node.body, functions)

    def render_generation_block(scope: dict, out: RenderBuffer) -> None:
        start, n_prior_spans = out.length, len(out.spans)
        body(scope, out)
        out.spans[n_prior_spans:] = [(start, out.length)] if out.length > start else []

    return render_generation_block


def _compile_statements(
    statements: list[Statement], functions: Functions
) -> RenderStep:
    steps = [_step(statement, functions) for statement in statements]

    def run(scope: dict, out: RenderBuffer) -> None:
        for step in steps:
            step(scope, out)

    return run


class Template:
    """A compiled template. ``tree`` is its AST after constant folding.

    ``variables`` are constants available to the template and must be plain JSON values. The template function
    ``escape`` escapes any ``control_tokens`` in a string; ``markers.unescaped`` reverses it.
    """

    def __init__(
        self, source: str, control_tokens: Sequence[str] = (), /, **variables: object
    ):
        self._variables = json.loads(json.dumps(variables))
        parsed = parse(source)
        escape = make_escaper(control_tokens)
        functions = {**FUNCTIONS, "escape": lambda value: escape(_text(value))}
        bindings = {name: Constant(value) for name, value in self._variables.items()}
        head = _fold_block(parsed.head, bindings, functions)
        body = _fold_block(
            parsed.body,
            bindings | {name: Name(name) for name in (parsed.item, "loop")},
            functions,
        )
        self.tree = TemplateAst(
            head, parsed.item, body, _fold_block(parsed.tail, bindings, functions)
        )
        self._head, self._body, self._tail = (
            _compile_statements(block, functions)
            for block in (head, body, self.tree.tail)
        )

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render ``messages`` as the slice starting at ``offset`` in a conversation of ``total`` messages.

        By default they are the whole conversation. Concatenating consecutive rendered slices gives the full rendering.
        """
        end = offset + len(messages)
        total = end if total is None else total
        scope, out = dict(self._variables), RenderBuffer()
        try:
            self._head(scope, RenderBuffer() if offset else out)
            for i, message in enumerate(messages, offset):
                loop = {
                    "index0": i,
                    "index": i + 1,
                    "first": i == 0,
                    "last": i + 1 == total,
                    "length": total,
                }
                self._body({**scope, "loop": loop, self.tree.item: message}, out)
            if end == total:
                self._tail(scope, out)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(f"The template failed: {error}.") from error
        return out
