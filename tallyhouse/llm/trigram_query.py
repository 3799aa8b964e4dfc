"""Derive the trigrams a text must contain to match a regular expression, following Cox (2012).

A trigram is three UTF-8 bytes, with ASCII letters lowercased, packed into an integer. A query may
produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

# Maximum number of literal strings that a subpattern may expand to.
_MAX_EXPANSIONS = 16

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches if every term matches."""

    terms: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches if any term matches."""

    terms: tuple["Query", ...]


Query = int | AllOf | AnyOf


def build_trigram_query(pattern: str) -> Query | None:
    """Build the query for `pattern` under `re.ASCII`, or return None if no trigram is required."""
    return _query_for_sequence(parser.parse(pattern, re.ASCII))


def trigrams_of(query: Query) -> set[int]:
    """Return all trigrams referenced by a query."""
    if isinstance(query, int):
        return {query}
    return set().union(*map(trigrams_of, query.terms))


def _query_for_sequence(nodes: Sequence[tuple]) -> Query | None:
    """Build a query, expanding adjacent nodes together to capture the trigrams that span them."""
    terms, prefixes = [], {b""}
    for node in nodes:
        literals = _expand_literals(node)
        if extended := _concat_literals(prefixes, literals):
            prefixes = extended
        else:
            terms += [
                _query_for_literals(prefixes),
                None if literals else _query_for_node(node),
            ]
            prefixes = literals or {b""}
    return _all_of([*terms, _query_for_literals(prefixes)])


def _query_for_node(node: tuple) -> Query | None:
    opcode, args = node
    if _is_plain_group(node):
        return _query_for_sequence(args[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_for_sequence, args[1]))
    if opcode in _REPEATS:
        return _query_for_sequence(list(args[2]) * min(args[0], 3))
    return None


def _expand_literals(node: tuple) -> set[bytes] | None:
    """Return the lowercased literals a node can match, or None if they are too many or unknown."""
    opcode, args = node
    if opcode in _ZERO_WIDTH:
        return {b""}
    if opcode is syntax.LITERAL:
        return {chr(args).encode(errors="surrogatepass").lower()}
    if opcode is syntax.RANGE and args[1] - args[0] < _MAX_EXPANSIONS:
        return _union_literals(
            [(syntax.LITERAL, code)] for code in range(args[0], args[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_literals([member] for member in args)
    if opcode is syntax.BRANCH:
        return _union_literals(args[1])
    if opcode in _REPEATS and args[1] <= _MAX_EXPANSIONS:
        return _union_literals(
            list(args[2]) * count for count in range(args[0], args[1] + 1)
        )
    return _union_literals([args[-1]]) if _is_plain_group(node) else None


def _is_plain_group(node: tuple) -> bool:
    """Return whether the node is a group without a local Unicode flag.

    With that flag, ASCII letters may also match their non-ASCII case variants.
    """
    return node[0] is syntax.SUBPATTERN and not node[1][1] & re.UNICODE


def _union_literals(alternatives: Iterable[Sequence[tuple]]) -> set[bytes] | None:
    literals = set()
    for nodes in alternatives:
        prefixes = {b""}
        for node in nodes:
            if not (prefixes := _concat_literals(prefixes, _expand_literals(node))):
                return None
        literals |= prefixes
    return literals if len(literals) <= _MAX_EXPANSIONS else None


def _concat_literals(
    prefixes: set[bytes], suffixes: set[bytes] | None
) -> set[bytes] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _query_for_literals(literals: set[bytes]) -> Query | None:
    return _any_of(
        _all_of(
            int.from_bytes(literal[start : start + 3])
            for start in range(len(literal) - 2)
        )
        for literal in sorted(literals)
    )


def _all_of(terms: Iterable[Query | None]) -> Query | None:
    required_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return (
        AllOf(required_terms)
        if len(required_terms) > 1
        else next(iter(required_terms), None)
    )


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(dict.fromkeys(terms))
    if None in alternatives:
        return None
    return AnyOf(alternatives) if len(alternatives) > 1 else alternatives[0]
