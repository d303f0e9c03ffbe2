"""Known licences, their restriction levels, and licence expression evaluation (SPDX specification, annex B)."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

# Restriction level of each licence category, from 0 (unrestricted reuse) to 1 (all rights reserved).
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
RESTRICTED = 0.9
RESERVED = 1.0

AND, OR, WITH = "AND", "OR", "WITH"
_PRECEDENCE = {OR: 1, AND: 2, WITH: 3}
# A version may be followed by the jurisdiction of a ported licence, or by a variant that does not affect its category.
_VARIANT = r"-[a-z]{2}|-igo|-(no-)?invariants|-no-copyleft-exception"
_VERSION_SUFFIX = re.compile(
    rf"(-\d+(\.\d+)+[a-z]?({_VARIANT})?)?(-only|-or-later|\+)?$"
)

ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Optional Creative Commons licence elements, with their spellings across licence versions.
_CC_ELEMENTS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": (
        "noderivatives",
        "no derivatives",
        "noderivs",
        "no derivs",
        "no derivative works",
    ),
}


class Licence(NamedTuple):
    label: str
    """Lower-case SPDX identifier without a version."""
    restriction: float
    notices: Sequence[str]
    """Phrases that identify the licence, as lower-case words separated by single spaces."""


def _build_cc_licence(restriction: float, *elements: str) -> Licence:
    """Build a CC BY licence with the given extra elements, matched by its abbreviation, URL and titles."""
    abbreviation = " ".join(("by", *elements))
    spellings = product(
        ["creative commons attribution"],
        *(_CC_ELEMENTS[element] for element in elements),
    )
    notices = (
        f"cc {abbreviation}",
        f"creativecommons org licenses {abbreviation}",
        *map(" ".join, spellings),
    )
    return Licence("-".join(("cc", "by", *elements)), restriction, notices)


# Common code and text licences, with their usual English names and tokenised URLs.
LICENCES = (
    Licence(
        "cc0",
        PUBLIC_DOMAIN,
        (
            "cc0 1 0",
            "creative commons zero",
            "public domain dedication",
            "creativecommons org publicdomain zero",
        ),
    ),
    Licence(
        "unlicense", PUBLIC_DOMAIN, ("the unlicense", "free and unencumbered software")
    ),
    Licence(
        "mit",
        PERMISSIVE,
        (
            "mit license",
            "permission is hereby granted free of charge",
            "opensource org licenses mit",
        ),
    ),
    Licence("isc", PERMISSIVE, ("isc license",)),
    Licence("zlib", PERMISSIVE, ("zlib license",)),
    Licence(
        "bsd",
        PERMISSIVE,
        (
            "bsd license",
            "bsd style license",
            "redistribution and use in source and binary forms",
        ),
    ),
    Licence("bsd-2-clause", PERMISSIVE, ("bsd 2 clause", "2 clause bsd license")),
    Licence("bsd-3-clause", PERMISSIVE, ("bsd 3 clause", "3 clause bsd license")),
    Licence(
        "apache",
        PERMISSIVE,
        ("apache license", "apache software license", "apache org licenses license"),
    ),
    Licence("bsl", PERMISSIVE, ("boost software license",)),
    Licence("mpl", WEAK_COPYLEFT, ("mozilla public license",)),
    Licence("epl", WEAK_COPYLEFT, ("eclipse public license",)),
    Licence(
        "lgpl",
        WEAK_COPYLEFT,
        ("lesser general public license", "library general public license", "gnu lgpl"),
    ),
    Licence("gpl", COPYLEFT, ("gnu general public license", "gnu gpl")),
    Licence("agpl", COPYLEFT, ("affero general public license", "gnu agpl")),
    Licence("gfdl", COPYLEFT, ("gnu free documentation license",)),
    Licence("odbl", COPYLEFT, ("open database license",)),
    _build_cc_licence(PERMISSIVE),
    _build_cc_licence(COPYLEFT, "sa"),
    _build_cc_licence(RESTRICTED, "nd"),
    _build_cc_licence(RESTRICTED, "nc"),
    _build_cc_licence(RESTRICTED, "nc", "sa"),
    _build_cc_licence(RESTRICTED, "nc", "nd"),
    Licence(ALL_RIGHTS_RESERVED, RESERVED, ("all rights reserved",)),
)

# Exceptions that allow combining the licensed work with other works, reducing copyleft to weak copyleft.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)


class LicenceTerms(NamedTuple):
    """The result of evaluating a licence expression."""

    restriction: float
    licence: str
    """The licence that determines the restriction level."""


@dataclass(frozen=True)
class Catalogue:
    licences: Sequence[Licence] = LICENCES
    linking_exceptions: Sequence[str] = LINKING_EXCEPTIONS

    @cached_property
    def restrictions(self) -> dict[str, float]:
        return {licence.label: licence.restriction for licence in self.licences}

    def evaluate(self, tokens: Iterable[str]) -> LicenceTerms:
        """Evaluate a tokenised SPDX expression.

        ``OR`` selects the less restrictive operand, ``AND`` the more restrictive one, and ``WITH`` a linking exception
        reduces copyleft to weak copyleft.
        """
        operands: list[LicenceTerms] = []
        for token in to_postfix(tokens):
            if token == WITH:
                exception, (restriction, licence) = (
                    operands.pop().licence,
                    operands.pop(),
                )
                is_relaxed = (
                    restriction == COPYLEFT
                    and label_of(exception) in self.linking_exceptions
                )
                operands.append(
                    LicenceTerms(
                        WEAK_COPYLEFT if is_relaxed else restriction,
                        f"{licence} {WITH} {exception}",
                    )
                )
            elif token in _PRECEDENCE:
                operands.append(
                    (min if token == OR else max)(operands.pop(), operands.pop())
                )
            else:
                operands.append(
                    LicenceTerms(self.restrictions.get(label_of(token), UNKNOWN), token)
                )
        return operands.pop()


def label_of(identifier: str) -> str:
    """Strip the version suffix from an identifier, e.g. ``gpl-2.0-or-later`` becomes ``gpl``."""
    return _VERSION_SUFFIX.sub("", identifier, count=1)


def is_identifier(token: str) -> bool:
    return token not in ("(", ")", *_PRECEDENCE)


def starts_operand(token: str) -> bool:
    return token == "(" or is_identifier(token)


def ends_operand(token: str) -> bool:
    return token == ")" or is_identifier(token)


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix with Dijkstra's shunting-yard algorithm. Raise ``ValueError`` if malformed.

    ``WITH`` has the highest precedence, then ``AND``, then ``OR``. ``WITH`` must appear between a single licence and
    a single exception. The parser is iterative, so parentheses may nest to any depth.
    """
    output, operator_stack, previous = [], [], "("
    for token in tokens:
        if starts_operand(token) == ends_operand(previous):
            raise ValueError(f"{token} is out of place")
        if (token == WITH and (previous == ")" or operator_stack[-1:] == [WITH])) or (
            previous,
            token,
        ) == (WITH, "("):
            raise ValueError(f"{WITH} needs one licence and one exception")
        if is_identifier(token):
            output.append(token)
        elif token == "(":
            operator_stack.append(token)
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif not (operator_stack and operator_stack.pop()):
                raise ValueError("a bracket is closed that was not opened")
        previous = token
    if "(" in operator_stack or not ends_operand(previous):
        raise ValueError("the expression is unfinished")
    return output + operator_stack[::-1]
