"""Generate labelled sentences to bootstrap a model when no annotated text is available. All values are synthetic.

Each sentence contains PII or a hard negative, with or without a preceding context keyword. Ambiguous values, such as
ten consecutive digits, are labelled as PII only when preceded by a keyword of the matching kind.
"""

import random
import re
import string
from collections.abc import Iterator

from landfall.llm.pii.candidates import CONTEXT_KEYWORDS
from landfall.llm.pii.patterns import Span, is_card

# Template placeholders, each replaced by a random character from its alphabet. W is replaced by a random word.
ALPHABETS = {
    "#": string.digits,
    "N": "2345678",
    "x": string.digits + "abcdef",
    "L": string.ascii_uppercase,
    "U": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}
# Templates that are PII regardless of context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W at W dot net",
        "W## @ W.de",
        "Wé@W.fr",
        "W.##@W.W.com",
    ),
    "ip": (
        "1##.N#.#.N#",
        "N#.1##.1##.#",
        "2xxx:xxx:xxxx::xxxx:xx",
        "2xxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx",
    ),
    "card": (
        "################",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "3" + "#" * 14,
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+1 (N##) N##-####",
        "0N ## ## ## ##",
        "0N# ########",
    ),
    "account": (
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB## UUUU #### #### #### ##",
    ),
    "ssn": ("N##-N#-N###",),
    "secret": (
        "AKIA" + "U" * 16,
        "AKIA" + "L" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
    ),
}
# Templates that are PII only when preceded by a matching context keyword.
AMBIGUOUS_TEMPLATES = {
    "phone": ("N##N######", "N## N## ####"),
    "ssn": ("N##N#N###", "N## N# N###"),
    "secret": ("#" + "x" * 39, "#" + "x" * 31, "#" + "x" * 63, "W##!", "**#*****"),
}
NON_PII_TEMPLATES = (
    "20##-0N-1#",
    "0N/1#/20##",
    "0N.0N.20##",
    "1#:N#:N#",
    "0N:1#:3#.###",
    "#.#.#",
    "N##.9##.#.####",
    "1.#.#.#.#.#",
    "978-#-###-#####-#",
    "###,###.##",
    "17###########",
    "####-####-####-####",
    "################",
    "0.########",
    "xxxxxxxx-xxxx-4xxx-xxxx-xxxxxxxxxxxx",
    "W/W/20##/W-W-W",
    "W_W_W_W_v#_W",
    "W at W.W",
    "W at #.##",
    "W @ ##.##",
    "AB##UUUUUUUUUUUU",
    "key: WW",
    "token = WW",
    "passed: WW",
    "##-###-###-####-##",
    "W-W-W-W-##-W",
)
FILLER_WORDS = "the of and to in is it for on with as we you our this that was der die und le la les el los que de en"
SEPARATORS = (" ", " ", ": ", " is ", " = ", ' = "', "=")


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        return _random_word(rng) if match[0] == "W" else rng.choice(ALPHABETS[match[0]])

    return re.sub(r"[#NxLU*W]", replace_placeholder, template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(filter(is_card, (value[:-1] + digit for digit in string.digits)))
    if kind == "account":
        number = int(
            "".join(
                str(int(char, 36))
                for char in value[4:].replace(" ", "") + value[:2] + "00"
            )
        )
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    return value


def _random_filler_text(rng: random.Random) -> str:
    templates = rng.choices(["W", None, "####"], [5, 5, 1], k=rng.randint(0, 8))
    return " ".join(
        _fill_template(template, rng) if template else rng.choice(FILLER_WORDS.split())
        for template in templates
    )


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their PII spans. The output is deterministic for a given `seed`."""
    rng = random.Random(seed)
    for _ in range(count):
        templates = rng.choices(
            [
                UNAMBIGUOUS_TEMPLATES,
                AMBIGUOUS_TEMPLATES,
                {"harmless": NON_PII_TEMPLATES},
            ],
            [3, 3, 4],
        )[0]
        kind = rng.choice(list(templates))
        value = _with_check_digits(
            kind, _fill_template(rng.choice(templates[kind]), rng)
        )
        context_kind = rng.choice(
            [kind, None, "harmless" if templates is AMBIGUOUS_TEMPLATES else None]
        )
        context = (
            rng.choice(CONTEXT_KEYWORDS[context_kind].split()) + rng.choice(SEPARATORS)
            if context_kind
            else ""
        )
        prefix = f"{_random_filler_text(rng)} {context}".lstrip()
        suffix = '"' if context.endswith('"') else rng.choice(["", "", ".", ","])
        is_pii = templates is UNAMBIGUOUS_TEMPLATES or (
            templates is AMBIGUOUS_TEMPLATES and context_kind == kind
        )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if is_pii else []
        yield f"{prefix}{value}{suffix} {_random_filler_text(rng)}", spans
