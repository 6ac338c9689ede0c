"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. Trigrams are lowercase
ASCII. Unsupported constructs are assumed to match anything, so a query may produce false positives
but never false negatives.
"""

from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Stop enumerating a subpattern's exact matches once there are more than this many.
_MAX_STRINGS = 32
_MAX_CHARACTERS = 8


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if it requires no trigrams."""
    return _as_query(_analyze_sequence(_parser.parse(pattern)))


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(parts) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a set of strings to a query requiring all trigrams of at least one of them."""
    if not isinstance(known, set):
        return known
    minimal = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _analyze_sequence(nodes) -> set[str] | Query:
    """Return all strings that the concatenated nodes match, or a query if there are too many."""
    strings, required = {""}, []
    for operator, argument in nodes:
        matches = _analyze_node(operator, argument)
        if not isinstance(matches, set):
            required += [strings, matches]
            strings = {""}
        elif len(strings) * len(matches) > _MAX_STRINGS:
            required.append(strings)
            strings = matches
        else:
            strings = {prefix + suffix for prefix in strings for suffix in matches}
    return _all_of(map(_as_query, [*required, strings])) if required else strings


def _analyze_alternation(sequences) -> set[str] | Query:
    branches = [_analyze_sequence(nodes) for nodes in sequences]
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_node(operator, argument) -> set[str] | Query:
    match operator:
        case syntax.LITERAL:
            return _analyze_char_class([(operator, argument)])
        case syntax.IN:
            return _analyze_char_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyze_alternation(argument[1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if max_count <= 3:
                return _analyze_alternation(
                    [list(body) * n for n in range(min_count, max_count + 1)]
                )
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_char_class(members) -> set[str] | Query:
    code_points = []
    for operator, argument in members:
        if operator not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if operator is syntax.RANGE else (argument, argument)
        if last > 0x7F:
            return MATCH_ALL
        code_points += range(first, last + 1)
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_CHARACTERS else MATCH_ALL
