"""Synthetic training data for the PII classifier, for teams without annotated text.

To avoid storing real PII as training data, every value is randomly generated in a common format.
So are the hard negatives: similar-looking non-PII values that the model must learn to ignore.
"""

import random
import string
from collections.abc import Iterator

from veilframe.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

# Each of these template placeholders expands to one random character; "~" expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}

_FORMATS = {
    "email": [
        "~@~.com",
        "~.~##@~.~.org",
        "~ü~@~.de",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
    ],
    "ip": [
        "1##.##.1##.#",
        "^#.1##.#.^#",
        "1##[.]^#[.]#[.]1##",
        "2001:%%%:%%%%::%%%%",
        "fe80::%%%%",
    ]
    + ["2%%%" + ":%%%%" * 7],
    "phone": ["(^##) ^##-####", "^##-^##-####", "^##.^##.####", "+1 (###) ###-####"]
    + [
        "+^# ^## ### ####",
        "+^# ^# ########",
        "0^ ## ## ## ##",
        "0^# #### ####",
        "0^##/#######",
    ],
    "national_id": ["^##-##-####"],
    "secret": ["%" * 32, "%" * 40, "&" * 40, "*" * 11 + "#", "*" * 24, "~_" + "*" * 36],
}

# Bare numbers that are only identifiable as PII by a preceding context keyword.
_CUE_DEPENDENT_FORMATS = {
    "phone": ["^#########", "^##-####", "^## ### ###", "0##########"],
    "national_id": ["^########", "^## ## ####"],
}

_NON_PII_FORMATS = [
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "20##-0#-2# 1#:3#:0#",
        "1#:2#:4#",
        "19##-20##",
    ),
    *(
        "^ ### ###",
        "^#.###.###",
        "^## ### ### ###",
        "#.########",
        "-^#.######",
        "^####.##",
    ),
    *(
        "978-#-##-######-#",
        "^####-####",
        "^#.#.####.###",
        "^# ^# ^# ^# ^# ^#",
        "^### ^### ^###",
    ),
    *(
        "#. #.#. ^#",
        "%%:%%:%%:%%:%%:%%",
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "AB##&&&&&&&&",
    ),
    *(
        "%" * 32,
        "%" * 40,
        "&" * 40,
        "~@#.#.#",
        "^ @ ^#.##",
        "~ @~.~",
        "~~",
        "~_~",
        "~::add",
    ),
    *("^" + "#" * length for length in (6, 7, 8, 9, 10, 11, 12, 14, 15, 17)),
]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with one generated value each, plus its span if it is PII (about half are)."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(PII_KINDS) if rng.random() < 0.5 else "harmless"
        has_cue = kind == "secret" or rng.random() < 0.5
        value = _generate_value(kind, has_cue, rng)
        context_word = (
            rng.choice(CONTEXT_KEYWORDS[kind].split())
            if has_cue
            else _fill_template("~", rng)
        )
        context_word = rng.choice(
            [context_word, context_word, context_word.title(), context_word.upper()]
        )
        separators = [": ", "=", ' = "', ': "']
        if kind != "secret":
            separators += [" ", " ", " ", " ", " is ", " no. ", ", ", ".\n"]
        separator = rng.choice(separators)
        prefix = _fill_template("~ ~ ~ ", rng) + context_word + separator
        closing_quote = '"' if separator.endswith('"') else ""
        suffix = closing_quote + _fill_template(
            rng.choice([" ~ ~", ". ~", ", ~", "\n~", ""]), rng
        )
        spans = (
            []
            if kind == "harmless"
            else [Span(kind, len(prefix), len(prefix) + len(value))]
        )
        yield prefix + value + suffix, spans


def _generate_value(kind: str, has_cue: bool, rng: random.Random) -> str:
    if kind == "card":
        digits = _fill_template(
            rng.choice(["4" + "#" * 14, "5" + "#" * 14, "37" + "#" * 12]), rng
        )
        return _format_in_groups_of_four(
            digits + str(-luhn_remainder(digits + "0") % 10), rng.choice(["", *" -."])
        )
    if kind == "iban":
        country, length = rng.choice([("DE", 18), ("ES", 20), ("FR", 23), ("BE", 12)])
        account = _fill_template("#" * length, rng)
        check_digits = 98 - iban_remainder(f"{country}00{account}")
        return _format_in_groups_of_four(
            f"{country}{check_digits:02}{account}", rng.choice(["", " "])
        )
    cue_formats = _CUE_DEPENDENT_FORMATS.get(kind, []) if has_cue else []
    return _fill_template(
        rng.choice(_FORMATS.get(kind, _NON_PII_FORMATS) + cue_formats), rng
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS[char]) if char in _ALPHABETS else char

    return "".join(map(expand_placeholder, template))


def _format_in_groups_of_four(value: str, separator: str) -> str:
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))
