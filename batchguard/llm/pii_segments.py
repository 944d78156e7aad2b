"""Generate candidate PII segments from text and extract their segment-level features."""

import re
from collections.abc import Iterator

from batchguard.llm.pii_patterns import extract_digits, is_ip, passes_luhn
from batchguard.llm.semi_markov import Segment

MAX_ENTITY_TOKENS = 9
MAX_ENTITY_CHARS = 64
# Every entity contains a digit or an at sign, which may be obfuscated.
ANCHOR_PATTERN = r"[0-9@]+|[\[(]at[\])]| at [a-z0-9-]{1,30} dot "

_ANCHOR = re.compile(ANCHOR_PATTERN)
_TOKEN = re.compile(r"(?:\+|\((?=[0-9]{2,5}\)))?[0-9]+(?![^\W_])|[^\W_]+")
_NUMBER = re.compile(r"[+(]?[0-9]+")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,}")
_AT_SIGN = re.compile(r" ?(?:@|[\[(]at[\])]) ?| at (?=[a-z0-9-]+ dot )")
_DOT = re.compile(r" ?[\[(](?:dot|\.)[\])] ?| dot ")
_WORD = re.compile(r"[^\W_]+")
_DIGIT = re.compile(r"[0-9]")
_DATE = re.compile(
    r"(?:19|20)\d\d([-/.])\d\d?\1\d\d?\b|\b\d\d?([-/.])\d\d?\2(?:19|20)\d\d"
)
_MAX_GAP = 3

Tokens = list[tuple[int, int]]


def candidate_regions(text: str) -> Iterator[Tokens]:
    """Yield the token spans of each region within ``MAX_ENTITY_CHARS`` of an anchor match.

    No other token can belong to an entity, so regions can safely be decoded independently.
    """
    start = end = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - MAX_ENTITY_CHARS > end:
            if end:
                yield [token.span() for token in _TOKEN.finditer(text, start, end)]
            start = anchor.start() - MAX_ENTITY_CHARS
        end = anchor.end() + MAX_ENTITY_CHARS
    if end:
        yield [token.span() for token in _TOKEN.finditer(text, start, end)]


def candidate_segments(text: str, tokens: Tokens) -> Iterator[Segment]:
    """Yield length-limited segments that consist of numbers or hex groups, or have an at sign."""
    numeric_run_start = 0
    for last, (last_start, end) in enumerate(tokens):
        if not _NUMBER.fullmatch(text, last_start, end):
            numeric_run_start = last + 1
        elif last and last_start - tokens[last - 1][1] > _MAX_GAP:
            numeric_run_start = last
        earliest = max(0, last - MAX_ENTITY_TOKENS + 1)
        lookback = text[max(tokens[earliest][0], end - MAX_ENTITY_CHARS) : end]
        if ":" not in lookback and not _AT_SIGN.search(lookback):
            earliest = max(earliest, numeric_run_start)
        for first in range(last, earliest - 1, -1):
            start = tokens[first][0]
            if end - start > MAX_ENTITY_CHARS or "\n" in (value := text[start:end]):
                break
            if _HEX_GROUPS.fullmatch(value):
                features = _hex_features(value)
            elif first >= numeric_run_start and len(value) >= 7:
                features = _number_features(value)
            elif len(parts := _AT_SIGN.split(value)) == 2:
                features = _address_features(value, *parts)
            else:
                continue
            yield Segment(
                first,
                last + 1,
                (*features, *_context_features(features[0], text, start, end)),
            )


def _number_features(value: str) -> tuple[str, ...]:
    digits = extract_digits(value)
    outline = _WORD.sub("9", value)
    is_card_like = (
        13 <= len(digits) <= 19 and digits[0] in "3456" and passes_luhn(digits)
    )
    return (
        "number",
        f"shape={_DIGIT.sub('9', value)}",
        f"outline={outline}",
        f"outline={outline} ip={is_ip(value)}",
        f"outline={outline} digits={len(digits)} zero={digits[0] == '0'}",
        f"digits={len(digits)}",
        f"card={is_card_like}",
        f"card={is_card_like} shape={_DIGIT.sub('9', value)}",
        f"date={bool(_DATE.search(value))}",
    )


def _hex_features(value: str) -> tuple[str, ...]:
    is_complete = "::" in value or value.count(":") == 7
    return (
        "hex",
        f"colons={value.count(':')} complete={is_complete}",
        f"complete={is_complete}",
    )


def _address_features(value: str, mailbox: str, domain: str) -> tuple[str, ...]:
    at_sign = value[len(mailbox) : len(value) - len(domain)]
    mailbox = _DOT.sub(".", mailbox)
    domain = _DOT.sub(".", domain)
    has_tld = "." in domain and domain.rpartition(".")[2].isalpha()
    return (
        "address",
        f"sign={at_sign}",
        f"mailbox={_WORD.sub('a', mailbox)}",
        f"domain={_WORD.sub('a', domain)}",
        f"broken={' ' in mailbox or ' ' in domain}",
        f"ending={has_tld}",
    )


def _context_features(
    segment_type: str, text: str, start: int, end: int
) -> tuple[str, ...]:
    """Return features for a segment's left and right boundaries and its preceding word."""
    left_context = _DOT.sub(".", text[max(0, start - 20) : start])
    right_context = _DOT.sub(".", text[end : end + 10])
    words = _WORD.findall(left_context)
    return (
        f"{segment_type} left={_classify_boundary(left_context[:-3:-1])}",
        f"{segment_type} right={_classify_boundary(right_context[:2])}",
        f"{segment_type} cue={words[-1].lower() if words else ''}",
    )


def _classify_boundary(context: str) -> str:
    """Classify a segment boundary from the two characters outside it, given nearest first."""
    if len(context) == 2 and context[0] in ".,:_+-/" and context[1].isalnum():
        return "joined"
    return "number" if context[1:].isdigit() or context == " )" else "free"
