"""License classification and evaluation of SPDX expressions using AND, OR and WITH."""

import re
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple


class Terms(IntEnum):
    """License categories, ordered from most restrictive to most permissive."""

    RESTRICTED = 0
    UNKNOWN = 1
    COPYLEFT = 2
    WEAK_COPYLEFT = 3
    PERMISSIVE = 4


# Label prefixes of well-known licenses, grouped by terms. The first match takes precedence.
TERMS_BY_FAMILY = {
    Terms.RESTRICTED: ("all-rights-reserved", "busl", "cc-by-nc", "cc-by-nd", "sspl"),
    Terms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    Terms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    Terms.PERMISSIVE: (
        "0bsd",
        "apache",
        "bsd",
        "bsl",
        "cc-by",
        "cc0",
        "isc",
        "mit",
        "public-domain",
        "unlicense",
        "zlib",
    ),
}
# Exceptions that limit copyleft obligations to the licensed work itself.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(r"[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?|\S")


class LicenseExpression(NamedTuple):
    """A normalized license expression with its effective terms and license labels."""

    expression: str
    terms: Terms
    labels: frozenset[str]


def _in_family(label: str, families: Iterable[str]) -> bool:
    return any(f"{label}-".startswith(f"{family}-") for family in families)


def normalize_license_id(identifier: str) -> str:
    """Map an ID to its label: ``apache-2.0`` to ``apache-2``, ``gpl-3.0-or-later`` to ``gpl-3``."""
    return re.sub(r"\.0\b|-only$|-or-later$|\+$", "", identifier)


def get_license_terms(label: str) -> Terms:
    matches = (
        terms
        for terms, families in TERMS_BY_FAMILY.items()
        if _in_family(label, families)
    )
    return next(matches, Terms.UNKNOWN)


def extract_leading_expression(line: str) -> str:
    """Return the leading expression of a lowercase line, without trailing prose or comments."""
    depth, after_operand = 0, False
    for match in _TOKEN.finditer(line):
        token = match[0]
        if after_operand and token not in PRECEDENCE and not (token == ")" and depth):
            return line[: match.start()]
        depth += (token == "(") - (token == ")")
        after_operand = token != "(" and token not in PRECEDENCE
    return line


def to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert infix tokens to postfix using Dijkstra's shunting-yard algorithm.

    WITH has the highest precedence and OR the lowest. All operators are left-associative.
    """
    operator_stack, expects_operand = [], True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif (
            expects_operand
            and token.isascii()
            and token[0].isalnum()
            and token not in PRECEDENCE
        ):
            expects_operand = False
            yield token
        elif not expects_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                yield operator
        else:
            raise ValueError(f"unexpected {token!r}")
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    yield from reversed(operator_stack)


def evaluate(expression: str) -> LicenseExpression:
    """Parse a license expression and compute its effective terms.

    OR takes the more permissive terms, AND the more restrictive, and WITH may relax copyleft to
    weak copyleft. Raises ValueError unless the input is a single, complete, lowercase expression.
    """
    tokens = [
        normalize_license_id(token) if token[0].isalnum() else token
        for token in _TOKEN.findall(expression)
    ]
    operands: list[tuple[Terms, str | None]] = []
    labels = []
    for token in to_postfix(tokens):
        if token not in PRECEDENCE:
            operands.append((get_license_terms(token), token))
            labels.append(token)
            continue
        (right, exception_id), (left, license_id) = operands.pop(), operands.pop()
        if token != "with":
            operands.append(
                (max(left, right) if token == "or" else min(left, right), None)
            )
        elif license_id and exception_id:
            relaxes_copyleft = (
                _in_family(labels.pop(), LINKING_EXCEPTIONS) and left == Terms.COPYLEFT
            )
            operands.append((Terms.WEAK_COPYLEFT if relaxes_copyleft else left, None))
        else:
            raise ValueError("WITH joins one licence and one exception")
    normalized = " ".join(
        token.upper() if token in PRECEDENCE else token for token in tokens
    )
    ((terms, _),) = operands
    return LicenseExpression(
        normalized.replace("( ", "(").replace(" )", ")"), terms, frozenset(labels)
    )
