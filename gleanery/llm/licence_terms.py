"""Licence openness scores and evaluation of SPDX licence expressions."""

import re
from typing import NamedTuple

# Openness scores from 0 (no reuse) to 1 (unrestricted), by regex over lower-case identifiers. The first match wins.
OPENNESS_SCORES = (
    (r"reserved|proprietary|licenseref-(proprietary|commercial).*", 0.0),
    (r"cc-by-(nc|nd).*|(busl|sspl|elastic)-.*", 0.2),
    (r"(a?gpl|gfdl|eupl|odbl)(-.*)?", 0.6),
    (r"(lgpl|mpl|epl|cddl|cc-by-sa)(-.*)?", 0.7),
    (r"(cc0|unlicense|0bsd|mit-0|wtfpl|public-domain)(-.*)?", 1.0),
    (r"(mit|bsd|apache|isc|zlib|bsl|psf|artistic|ofl|cc-by)(-.*)?", 0.9),
)
DEFAULT_OPENNESS_SCORE = 0.5

# A licence exception only adds permissions, but it never makes a licence permissive.
EXCEPTION_BONUS, EXCEPTION_CEILING = 0.1, 0.8

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_RE = re.compile(r"[ \t]*+([()]|[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?)")


class LicenceTerms(NamedTuple):
    """The licences named in an expression and the openness score of the most permissive option."""

    labels: set[str]
    openness: float
    is_single: bool = False


def openness(identifier: str) -> float:
    """Return the openness score of a licence identifier."""
    name = identifier.removesuffix("+")
    return next(
        (score for pattern, score in OPENNESS_SCORES if re.fullmatch(pattern, name)),
        DEFAULT_OPENNESS_SCORE,
    )


def evaluate(text: str) -> LicenceTerms | None:
    """Evaluate the SPDX expression at the start of ``text`` by shunting-yard. Return ``None`` if it is malformed.

    Operators are case-insensitive. WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the end
    of the line or at the first token that cannot continue the expression, such as a comment terminator.
    """
    operands = []
    operators = []
    pos = 0
    depth = 0
    expects_operand = True

    def reduce_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            right, left = operands.pop(), operands.pop()
            operands.append(
                left and right and _apply_operator(operators[-1], left, right)
            )
            operators.pop()

    while match := _TOKEN_RE.match(text, pos):
        token, pos = match[1].lower(), match.end()
        if expects_operand and token == "(":
            operators.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            operands.append(LicenceTerms({token}, openness(token), is_single=True))
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            reduce_operators(_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            reduce_operators(1)
            operators.pop()
            depth -= 1
        else:
            break
    if expects_operand or depth:
        return None
    reduce_operators(1)
    return operands[0]


def _apply_operator(
    operator: str, left: LicenceTerms, right: LicenceTerms
) -> LicenceTerms | None:
    """Combine two operands: OR takes the higher score, AND the lower, and WITH adds an exception to one licence."""
    if operator != "with":
        smaller, larger = sorted([left.labels, right.labels], key=len)
        larger |= smaller
        return LicenceTerms(
            larger, (max if operator == "or" else min)(left.openness, right.openness)
        )
    if not (left.is_single and right.is_single):
        return None
    adjusted_score = max(
        left.openness, min(round(left.openness + EXCEPTION_BONUS, 2), EXCEPTION_CEILING)
    )
    return LicenceTerms({"-with-".join([*left.labels, *right.labels])}, adjusted_score)
