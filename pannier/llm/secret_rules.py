"""Regex rules for detecting secrets, and broader patterns that extract candidates for the model to score."""

import re
from typing import NamedTuple

from pannier.llm.char_cnn import AFTER, BEFORE


class Rule(NamedTuple):
    """A rule that flags ``group`` of each leftmost, non-overlapping match if it has at least ``shortest`` characters."""

    kind: str
    pattern: re.Pattern
    group: int
    shortest: int


# Match values assigned to a credential keyword, cloud access key ids, and long hex strings.
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    Rule("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    Rule("hex", re.compile("[0-9a-f][0-9a-f]{23,}"), 0, 24),
)

# A maximal run of 12 or more token characters that mixes letters and digits or has a lowercase-to-uppercase transition.
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{12})(?=[0-9_+/-]*+[A-Za-z])(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++={0,2}",
    re.ASCII,
)

# A credential keyword and the value after it, which extends to the closing quote or, if unquoted, to whitespace.
CREDENTIAL_PREFIX_PATTERN = re.compile(
    r"(?=[acpkstb])(?:pass(?:word|wd|phrase|code)?|pwd?|pin|secret|token|key|credential|auth(?:orization)?|bearer)s?"
    r"""(?:(?:[_.-]\w{1,24})?["']?[ \t]*(?:=>|:=|[:=])|[ \t]+(?:is|was)(?::|(?=[ \t]))|(?<=bearer)[ \t])\s*""",
    re.IGNORECASE | re.ASCII,
)
VALUE_PATTERN = re.compile(r""""((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|(\S+)""")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_rule_matches(text: str) -> dict[Span, int]:
    """Map each secret found by a rule to the start of its full match, which for an assignment is the keyword."""
    return {
        Span(rule.kind, *match.span(rule.group)): match.start()
        for rule in RULES
        for match in rule.pattern.finditer(text)
        if len(match[rule.group]) >= rule.shortest
    }


def find_rule_spans(text: str) -> list[Span]:
    """Return the rule spans, sorted by start and then in ``RULES`` order. Spans of different kinds may overlap."""
    return sorted(find_rule_matches(text), key=lambda span: span.start)


def find_candidate_spans(text: str) -> list[Span]:
    """Return the rule spans plus a ``model`` span for each candidate they don't fully cover, sorted by start."""
    rule_spans = find_rule_spans(text)
    covered = bytearray(len(text))
    for _, start, end in rule_spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = {
        match.span() for match in CANDIDATE_PATTERN.finditer(text)
    } | find_credential_values(text)
    model_spans = (
        Span("model", *span)
        for span in sorted(candidates)
        if covered.find(0, *span) >= 0
    )
    return sorted([*rule_spans, *model_spans], key=lambda span: span.start)


def find_credential_values(text: str) -> set[tuple[int, int]]:
    """Return the start and end of each value that follows a credential keyword, regardless of length or characters.

    Values nested inside another value are not reported separately.
    """
    spans, prev_end = set(), 0
    for prefix in CREDENTIAL_PREFIX_PATTERN.finditer(text):
        if prefix.end() >= prev_end and (
            value := VALUE_PATTERN.match(text, prefix.end())
        ):
            spans.add(value.span(value.lastindex))
            prev_end = value.end()
    return spans


def extract_context(text: str, span: Span) -> tuple[str, str, str]:
    """Return the span's left context, text and right context."""
    _, start, end = span
    return (
        text[max(start - BEFORE, 0) : start],
        text[start:end],
        text[end : end + AFTER],
    )
