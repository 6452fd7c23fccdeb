"""Evaluating SPDX licence expressions, such as `MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`."""

import re
from dataclasses import dataclass

UNKNOWN = "unknown-license"

# Restriction score for each license label, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    "cc0": 0.1,
    "unlicense": 0.1,
    "apache": 0.25,
    "bsd": 0.25,
    "cc-by": 0.25,
    "isc": 0.25,
    "mit": 0.25,
    "zlib": 0.25,
    "epl": 0.5,
    "lgpl": 0.5,
    "mpl": 0.5,
    "cc-by-sa": 0.7,
    "gfdl": 0.7,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    UNKNOWN: 0.9,
    "all-rights-reserved": 1.0,
}
# Linking exceptions, which reduce strong copyleft to weak copyleft.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_LABEL = re.compile(
    f"({'|'.join(sorted(RESTRICTION_SCORES, key=len, reverse=True))})(?![a-z])"
)


@dataclass(frozen=True)
class LicenseTerms:
    """The license labels in an expression and the restriction score of its most permissive option."""

    labels: frozenset[str]
    restriction: float


class MalformedExpressionError(ValueError):
    """Raised when the text is not a valid license expression."""


def evaluate(text: str, start: int = 0) -> tuple[LicenseTerms, int]:
    """Evaluate the lowercase expression at `start` and return its terms and end offset.

    Parsing stops at prose, a comment delimiter or the end of the line. OR offers a choice, so the more permissive
    operand applies. AND requires both operands, so the more restrictive one applies.
    """
    tokens, end = _to_postfix(text, start)
    stack: list[str | LicenseTerms] = []
    for token in tokens:
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(
                _apply_license_exception(left, right)
                if token == "with"
                else _combine_terms(token, left, right)
            )
        else:
            stack.append(token)
    return _resolve_terms(stack.pop()), end


def _to_postfix(text: str, offset: int) -> tuple[list[str], int]:
    """Convert an expression to postfix with the shunting-yard algorithm, returning the tokens and end offset."""
    output = []
    operator_stack = []
    expects_operand = True
    while match := _TOKEN.match(text, offset):
        token = match[1]
        if token in _PRECEDENCE or token == ")":
            if expects_operand:
                raise MalformedExpressionError(f"a licence is missing before {token!r}")
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                break
        elif not expects_operand:
            break
        elif token == "(":
            operator_stack.append(token)
        else:
            output.append(token)
            expects_operand = False
        offset = match.end()
    if expects_operand or "(" in operator_stack:
        raise MalformedExpressionError("the expression ends too early")
    return output + operator_stack[::-1], offset


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if isinstance(operand, LicenseTerms):
        return operand
    label = match[1] if (match := _LABEL.match(operand)) else UNKNOWN
    return LicenseTerms(frozenset([label]), RESTRICTION_SCORES[label])


def _combine_terms(
    operator: str, left: str | LicenseTerms, right: str | LicenseTerms
) -> LicenseTerms:
    left = _resolve_terms(left)
    right = _resolve_terms(right)
    combine_scores = min if operator == "or" else max
    return LicenseTerms(
        left.labels | right.labels, combine_scores(left.restriction, right.restriction)
    )


def _apply_license_exception(
    identifier: str | LicenseTerms, exception: str | LicenseTerms
) -> LicenseTerms:
    if isinstance(identifier, LicenseTerms) or isinstance(exception, LicenseTerms):
        raise MalformedExpressionError("WITH joins one licence and one exception")
    terms = _resolve_terms(identifier)
    has_gpl_linking_exception = "gpl" in terms.labels and exception.startswith(
        _LINKING_EXCEPTIONS
    )
    return LicenseTerms(
        terms.labels | {"with-exception"},
        RESTRICTION_SCORES["lgpl"] if has_gpl_linking_exception else terms.restriction,
    )
