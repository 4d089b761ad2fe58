"""Build regular expressions from lists of literal strings."""

from collections.abc import Iterable
from itertools import batched, groupby
from math import isqrt
from operator import itemgetter
from os.path import commonprefix

# Above this limit, alternatives are grouped by first-character range instead of being tried one by one.
_MAX_FLAT_ALTERNATIVES = 9


def _escape_literal(text: str) -> str:
    return "".join(
        char if char.isalnum() or char == " " else rf"\x{{{ord(char):x}}}"
        for char in text
    )


def build_trie_pattern(literals: Iterable[str]) -> str:
    """Build a regex matching any of one or more literals, preferring the longest and factoring out common prefixes."""
    literals = sorted(literals)
    prefix = commonprefix(literals)
    suffixes = [literal[len(prefix) :] for literal in literals if literal != prefix]
    if not suffixes:
        return _escape_literal(prefix)
    branches = [
        (_escape_literal(char), build_trie_pattern(group))
        for char, group in groupby(suffixes, itemgetter(0))
    ]
    if len(branches) > _MAX_FLAT_ALTERNATIVES:
        groups = (
            zip(*group, strict=True)
            for group in batched(branches, 2 * isqrt(len(branches)))
        )
        alternatives = [
            f"(?=[{chars[0]}-{chars[-1]}])(?:{'|'.join(patterns)})"
            for chars, patterns in groups
        ]
    else:
        alternatives = [pattern for _, pattern in branches]
    if literals[0] == prefix:
        alternatives.append("")
    return f"{_escape_literal(prefix)}(?:{'|'.join(alternatives)})"
