"""PII candidate span detection and feature extraction for the PII classifier.

Strict rules find the spans that are always redacted. Candidate generators add anything that
resembles PII, including overlapping spans. All patterns run in linear time, even on adversarial input.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A labeled, half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


# Text that doesn't match this pattern contains no spans. Evaluated by Arrow's regex engine.
PREFILTER_PATTERN = r"[0-9@:=]|[\[(<{](?i:at)[\])>}]"

_MAILBOX_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_STRICT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STRICT_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_STRICT_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT_SIGN = re.compile(r"@|[\[(<{][aA][tT][\])>}]")
_MAILBOX = re.compile(r"[\w.%+'-]{1,64} ?\Z")
_DOMAIN = re.compile(
    r" ?[\w-]{1,63}(?:(?:\.| ?[\[(<{]dot[\])>}] ?| dot )[\w-]{1,63}){1,8}", re.I
)
_DIGIT_RUN = re.compile(r"[0-9]+(?:[ ().\-/]{1,2}[0-9]+)*")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3}")
_IPV6_CANDIDATE = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ASSIGNED_SECRET = re.compile(r"""[:=] {0,2}["']?([A-Za-z0-9+/_!#$%&*-]{8,}={0,2})""")
_DATE = re.compile(
    r"(?:19|20)\d\d[-./]\d\d?[-./]\d\d?\b|\b\d\d?[-./]\d\d?[-./](?:19|20)\d\d\b"
)
_WORD = re.compile(r"[^\W\d_]+")

# Keywords that typically precede each kind of PII, or similar-looking non-PII values.
CONTEXT_KEYWORDS = {
    "email": "email mail mailto contact write correo courriel kontakt",
    "ip": "ip host client server address peer login",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "iban": "iban account bank konto compte cuenta",
    "national_id": "ssn social security taxpayer",
    "secret": "token key secret password passwd pwd apikey auth",
    "harmless": "order invoice isbn sku version build serial ref tracking total price date commit "
    "sha checksum id item part page",
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation.

    An email is a mailbox, ``@`` and a dotted domain. An IP is four numbers up to 255. A card has 13
    to 19 digits that pass the Luhn check. A phone number starts with ``+`` and has 9 to 15 digits.
    """
    spans, cursor = [], 0
    for domain in _STRICT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARS))
        cursor = domain.start()
        if start < domain.start():
            spans.append(Span("email", start, domain.end()))
            cursor = domain.end()
    for kind, pattern, is_valid in (
        ("ip", _STRICT_IP, _is_ipv4),
        ("card", _STRICT_CARD, _is_card_number),
        ("phone", _STRICT_PHONE, _is_phone_number),
    ):
        spans += [
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that loosely matches a PII format."""
    for at_sign in _AT_SIGN.finditer(text):
        if domain := _DOMAIN.match(text, at_sign.end()):
            if mailbox := _MAILBOX.search(
                text, max(0, at_sign.start() - 65), at_sign.start()
            ):
                yield Span("email", mailbox.start(), domain.end())
    yield from (Span("ip", *match.span()) for match in _DOTTED_QUAD.finditer(text))
    if ":" in text:
        yield from (
            Span("ip", *match.span()) for match in _IPV6_CANDIDATE.finditer(text)
        )
    for digit_run in _DIGIT_RUN.finditer(text):
        yield from _find_numeric_spans(text, digit_run)
    yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
    yield from (
        Span("secret", *match.span(1)) for match in _ASSIGNED_SECRET.finditer(text)
    )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate span's format and context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    digit_groups = _DIGITS.findall(value) or [""]
    group_lengths = [len(group) for group in digit_groups]
    char_probs = [count / len(value) for count in Counter(value).values()]
    words_before = _WORD.findall(before.lower())[-3:]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        _is_valid_for_kind(span.kind, value),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digit_groups[0][:1] or -1),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(prob * math.log2(prob) for prob in char_probs),
        *map(value.count, " -./:+@("),
        value.count("(") == value.count(")"),
        bool(_DATE.search(value)),
        value[-2:].isalpha(),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.rstrip(" ().-/")[-1:].isdigit(),
        after.lstrip(" ().-/")[:1].isdigit(),
        before[-1:] in ("'", '"'),
        not _CONTEXT_KEYWORD_SETS[span.kind].isdisjoint(words_before),
        not _CONTEXT_KEYWORD_SETS["harmless"].isdisjoint(words_before),
    ]


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_numeric_spans(text: str, digit_run: re.Match) -> Iterator[Span]:
    """Yield spans of up to six consecutive digit groups, once per kind that fits the digit count."""
    digit_groups = [group.span() for group in _DIGITS.finditer(text, *digit_run.span())]
    for i, (start, _) in enumerate(digit_groups):
        phone_start = start - (text[start - 1 : start] in ("+", "("))
        n_digits = 0
        for group_start, end in digit_groups[i : i + 6]:
            n_digits += end - group_start
            if 7 <= n_digits <= 15:
                yield Span("phone", phone_start, end)
            if 13 <= n_digits <= 19:
                yield Span("card", start, end)
            if n_digits == 9:
                yield Span("national_id", start, end)


def _is_valid_for_kind(kind: str, value: str) -> bool:
    if kind == "ip":
        return _is_ipv6(value) if ":" in value else _is_ipv4(value)
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    return (
        _is_card_number(value)
        if kind == "card"
        else kind == "phone" and _is_phone_number(value)
    )


def _is_ipv4(value: str) -> bool:
    return all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in _DIGITS.findall(value)
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card_number(value: str) -> bool:
    digits = "".join(_DIGITS.findall(value))
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15
