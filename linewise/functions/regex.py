"""Regular-expression helpers with Java (``java.util.regex``) meaning.

Spark evaluates ``rlike`` and ``regexp_extract`` with Java's engine, so
patterns mean exactly what they mean in Java.  The only thing Spark cannot
tell us is how many capture groups a pattern has, which fixes the width of
the ``groups`` array; :func:`capture_group_count` reads that from the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def capture_group_count(pattern: str) -> int:
    """Number of capturing groups in a Java regular expression.

    Counts ``(`` that opens a group, skipping escapes, ``\\Q...\\E`` quotes,
    character classes and non-capturing constructs ``(?...)``.  Named groups
    ``(?<name>...)`` capture; lookbehinds ``(?<=`` and ``(?<!`` do not.
    """
    n = 0
    i = 0
    depth = 0  # character-class nesting
    size = len(pattern)
    while i < size:
        ch = pattern[i]
        if ch == "\\":
            if pattern.startswith("\\Q", i):
                end = pattern.find("\\E", i + 2)
                i = size if end < 0 else end + 2
                continue
            i += 2
            continue
        if depth:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
            i += 1
            continue
        if ch == "[":
            depth = 1
            i += 1
            # A ']' right after '[' or '[^' is a literal member.
            if i < size and pattern[i] == "^":
                i += 1
            if i < size and pattern[i] == "]":
                i += 1
            continue
        if ch == "(":
            if pattern.startswith("(?", i):
                if pattern.startswith("(?<", i) and i + 3 < size and pattern[i + 3].isalpha():
                    n += 1
            else:
                n += 1
        i += 1
    return n


def regex_groups(text: Column, pattern: str, groups: int | None = None) -> Column:
    """Every capture group of the leftmost match, '' for a group that did not take part.

    An empty ``array<string>`` when the pattern has no groups.  Rows without
    a match also get '' per group, so filter with ``rlike`` first.
    """
    if groups is None:
        groups = capture_group_count(pattern)
    if groups == 0:
        return F.array().cast("array<string>")
    return F.array(*[F.regexp_extract(text, pattern, i) for i in range(1, groups + 1)])


#: What ``\\s`` matches and ``$`` may leave after it: the characters that part words.
SPACES = " \t\n\x0b\f\r\x85\u2028\u2029"

#: Elements that match only between words: white space, or an end of the text.
_EDGE = re.compile(rf"\(\?:\^\|\\s\)|\(\?:\\s\|\$\)|\\[sAzZ]|\\?[{SPACES}]|[$^]")
_REPEAT = re.compile(r"(?:([*?]|\{[^}]*\})|\+)[+?]?")

#: Flags for the rest of the pattern, and escapes that take an argument: they change what follows means.
_UNCLEAR = re.compile(r"\(\?[a-zA-Z-]+\)|\\[^\WbBdDsSwWAzZhHvVRGtnrfae]")

#: The flag that allows comments, in which brackets mean nothing.
_COMMENTS = re.compile(r"\(\?[a-zA-Z-]*x")


def _element_end(pattern: str, start: int) -> int:
    """Where the group, character class, escape or character at ``start`` ends."""
    closing = {"(": ")", "[": "]"}.get(pattern[start])
    if not closing:
        return start + (3 if pattern.startswith("\\c", start) else 2 if pattern[start] == "\\" else 1)
    at = start + 1
    if closing == "]":
        at += pattern.startswith("^", at)
        at += pattern.startswith("]", at)
    while pattern[at] != closing:
        # Inside a character class, parentheses are characters.
        at = at + 1 if closing == "]" and pattern[at] == "(" else _element_end(pattern, at)
    return at + 1


def required_texts(pattern: str) -> tuple[list[str], list[str]]:
    """Texts that every match of ``pattern`` contains: whole words, and others.

    A whole word stands between white space or ends of the text.  Only what is
    certain is returned, so a pattern may have neither, such as one with
    alternatives or inline flags.
    """
    pattern = re.sub(r"(?s)\\Q(.*?)(?:\\E|\Z)|\\.", lambda m: m[0] if m[1] is None else re.escape(m[1]), pattern)
    if _COMMENTS.search(pattern):
        return [], []
    words, others = [], []
    run, after_edge, at = "", False, 0
    while at <= len(pattern):
        edge = _EDGE.match(pattern, at)
        end = edge.end() if edge else _element_end(pattern, at) if at < len(pattern) else at
        element = pattern[at:end]
        if element == "|" or (not edge and _UNCLEAR.match(element)):
            return [], []
        repeat = _REPEAT.match(pattern, end)
        certain = not (repeat and repeat[1])
        escaped = element[:1] == "\\"
        literal = not edge and element != "." and (len(element) == 1 or (escaped and not element[1:].isalnum()))
        if literal and certain:
            run += element[escaped:]
        if not literal or repeat:
            at_edge = bool(edge) and certain
            if run:
                (words if after_edge and at_edge else others).append(run)
            run, after_edge = "", at_edge
        at = max(repeat.end() if repeat else end, at + 1)
    return words, others
