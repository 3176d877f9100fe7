"""Generate PII candidates with high-recall patterns and extract the features used to score them."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable
from itertools import accumulate, compress, pairwise, product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    is_card,
    is_ip,
    is_phone,
)

# API key prefixes of some well-known services.
KEY_PREFIXES = "AKIA|AIza|ghp_|sk-|xox[bp]-"
# Every kind of PII contains a match for this pattern, so texts and lines without one are skipped.
PREFILTER_PATTERN = rf"{KEY_PREFIXES}|(?i)[0-9@]|[\[(](?:at|dot)[\])]| dot |(?:pass|pwd|secret|token|key)\w*[\"']? ?[:=]"
CONTEXT_CHARS = 40

# Context keywords that indicate each kind of PII, or non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach correo courriel kontakt",
    "ip": "ip address host server client from login connected",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "account": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security taxpayer",
    "secret": "token secret password passwd pwd key apikey bearer credential",
    "harmless": "version release build order invoice isbn serial part sku commit sha checksum hash total section page",
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _is_ssn(value: str) -> bool:
    """Return whether the value could be a US Social Security number."""
    digits = extract_digits(value)
    return (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


def _has_alpha_suffix(value: str) -> bool:
    return value[-2:].isalpha()


def _has_alpha_and_non_alpha(value: str) -> bool:
    return any(map(str.isalpha, value)) and not value.isalpha()


class PatternRecognizer(NamedTuple):
    """A regex whose first capture group is the candidate, and a validator whose result is used as a feature.

    Patterns inside a lookahead are tried at each position, so their candidates may overlap.
    """

    kind: str
    pattern: re.Pattern
    check: Callable[[str], bool]


_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
RECOGNIZERS = tuple(
    PatternRecognizer(kind, re.compile(pattern), validator)
    for kind, pattern, validator in (
        (
            "email",
            rf"(?i)(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++)",
            _has_alpha_suffix,
        ),
        ("ip", r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))", is_ip),
        (
            "ip",
            r"(?i)(?<![\w:])(?=[a-f:]{0,39}[0-9])([0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7})(?![\w:])",
            _is_ipv6,
        ),
        (
            "card",
            r"(?<![0-9])(?=([0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9]))",
            is_card,
        ),
        (
            "phone",
            r"(?<![0-9])(?=((?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4})(?![0-9]))",
            is_phone,
        ),
        (
            "phone",
            r"(?<![0-9])(\(?0[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,5})(?![0-9])",
            is_phone,
        ),
        (
            "account",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _is_iban,
        ),
        ("ssn", r"(?<![0-9])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])", _is_ssn),
        (
            "secret",
            r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([\w+/-]{20,}+=*)",
            _has_alpha_and_non_alpha,
        ),
        (
            "secret",
            rf"(?a)\b((?:{KEY_PREFIXES})[\w-]{{16,}}+)",
            _has_alpha_and_non_alpha,
        ),
        (
            "secret",
            r"(?ai)(?:pass|pwd|secret|token|key)\w{0,16}[\"']? ?[:=] ?[\"']?([^\s\"',;]{5,}[^\s\"',;.])",
            _has_alpha_and_non_alpha,
        ),
    )
)
N_FEATURES = len(KINDS) + 20


class Candidate(NamedTuple):
    span: Span
    features: list[float]


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _format_features(value: str, recognizer: PatternRecognizer) -> list[float]:
    return [
        *(recognizer.kind == kind for kind in KINDS),
        recognizer.check(value),
        len(value),
        len(extract_digits(value)),
        len(extract_digits(value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(re.findall(r"[^\W_]+", value)),
        _entropy(value),
        "(" in value or "[" in value,
        value.count("(") != value.count(")"),
        "-" in value,
        "." in value,
        "/" in value,
        "@" in value or " dot " in value,
    ]


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> float:
    """Return the reciprocal rank (1, 1/2, ...) of the first keyword in `words`, or 0 if there is none."""
    return next(
        (1 / rank for rank, word in enumerate(words, 1) if word in keywords), 0.0
    )


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    words_before, words_after = (
        re.findall(r"[^\W\d_]+", context.lower()) for context in (before, after)
    )
    return [
        _keyword_proximity(words_before[::-1], _CONTEXT_KEYWORD_SETS[span.kind]),
        _keyword_proximity(words_before[::-1], _CONTEXT_KEYWORD_SETS["harmless"]),
        _keyword_proximity(words_after, _CONTEXT_KEYWORD_SETS[span.kind]),
        bool(re.search(r"(?:\w|[0-9][.:/-])\Z", before)),
        bool(re.search(r"\+[0-9]{1,3} ?\(?\Z", before)),
        bool(re.match(r"\w|[.:/-][0-9]", after)),
        bool(re.search(r"[:=] ?[\"']?\Z", before)),
    ]


def _candidate_line_bounds(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of lines that may contain PII. No recognizer matches across a line break."""
    lines = text.split("\n")
    line_mask = (
        pc.match_substring_regex(pa.array(lines), PREFILTER_PATTERN).to_pylist()
        if len(lines) > 1
        else [True]
    )
    return list(
        compress(
            pairwise(accumulate((len(line) + 1 for line in lines), initial=0)),
            line_mask,
        )
    )


def generate_candidates(text: str) -> list[Candidate]:
    """Return the candidates from all recognizers, each with `N_FEATURES` features."""
    candidates = []
    for line_bounds, recognizer in product(_candidate_line_bounds(text), RECOGNIZERS):
        for match in recognizer.pattern.finditer(text, *line_bounds):
            span = Span(recognizer.kind, *match.span(1))
            candidates.append(
                Candidate(
                    span,
                    _format_features(match[1], recognizer)
                    + _context_features(text, span),
                )
            )
    return candidates
