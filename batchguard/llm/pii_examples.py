"""Generate synthetic training passages for the span model when a corpus has no PII annotations.

Regex matches in the corpus serve as positive examples. Their contexts are reused with synthetic
values in formats the regexes miss, and with non-PII values that look similar (hard negatives).
"""

import re
import string
from collections.abc import Sequence
from random import Random

from batchguard.llm.pii_patterns import Span, extract_digits, passes_luhn

# Template placeholders: # = digit, N = digit from 2 to 9, I = first digit of a card number,
# O = octet (0-255), H = hex group, W = word, Y = year, M = month, D = day.
PII_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.W@W.W",
        "W_W##@W.W.W",
        "W.##@W#.W.W",
        "W @ W.W",
        "W [at] W [dot] W",
        "W.W [at] W [dot] W",
        "W[at]W[dot]W",
        "W (at) W (dot) W",
        "W.W(at)W.W",
        "W[at]W.W.W",
        "W at W dot W",
        "W dot W at W dot W",
        "W [at] W.W",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2###:H:H:H:H:H:H:H",
        "2###:H::H",
        "fe80::H:H:H",
    ),
    "card": (
        "I### #### #### ####",
        "I###-####-####-####",
        "I###.####.####.####",
        "I###############",
        "3### ###### #####",
        "3###-######-#####",
        "3##############",
        "3### ###### ####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "1-N##-N##-####",
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "0N# #### ####",
        "0N### ######",
        "0N## #######",
        "0N ## ## ## ##",
        "0N#/#######",
        "00N# ## ### ####",
        "(0N#) #### ####",
    ),
}
NON_PII_TEMPLATES = (
    "Y-M-D",
    "D.M.Y",
    "M/D/Y",
    "Y-M-D M:D:D",
    "M:D:D",
    "Y-Y",
    "Y Y Y",
    "Y, Y",
    "(Y) N##-N##",
    "N,###,###",
    "N.###.###",
    "N ### ###",
    "N##,###.##",
    "N.######",
    "N#.##.###",
    "N#.#.N####.N###",
    "N######",
    "N#########",
    "N############",
    "N###############",
    "N### #### #### ####",
    "N###-####-####-####",
    "N##############",
    "978-#-###-#####-#",
    "N####-####",
    "# # # # # # # # # #",
    "N## N## N## N##",
    "N##, N##, N###",
    "N## - N###",
    "9##.O.7##.O",
    "N# N# N# N# N# N#",
    "O.O.O.O.O.O",
    "W @W",
    "W @ W",
    "N# @ N#.##",
    "W@N.#.##",
    "W@W",
)
CONTEXT_KEYWORDS = {
    "email": ("email", "contact", "to"),
    "ip": ("ip", "host", "from"),
    "card": ("card", "visa", "amex"),
    "phone": ("call", "phone", "tel", "fax"),
    None: ("order", "version", "isbn", "total", "invoice", "from", "to"),
}

Passage = tuple[str, list[Span]]


def generate_passages(
    contexts: Sequence[tuple[str, str]], n_passages: int, seed: int
) -> list[Passage]:
    """Generate annotated passages, each with one synthetic value and its surrounding context."""
    rng = Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in PII_TEMPLATES.items()
        for template in kind_templates
    ]
    templates += [(None, template) for template in NON_PII_TEMPLATES]
    passages = []
    for i in range(n_passages):
        kind, template = templates[i % len(templates)]
        if contexts and rng.random() < 0.5:
            before, after = rng.choice(contexts)
        else:
            keyword = rng.choice(CONTEXT_KEYWORDS[kind])
            before = _fill_template(
                rng.choice(["", "W W ", "W (", f"W {keyword} ", f"{keyword}: "]), rng
            )
            after = _fill_template(rng.choice(["", " W W", ". W", ", W", ") W"]), rng)
        value = _fill_template(template, rng)
        while _is_card_number(value) != (kind == "card"):
            value = _fill_template(template, rng)
        spans = [Span(kind, len(before), len(before) + len(value))] if kind else []
        passages.append((before + value + after, spans))
    return passages


def _is_card_number(value: str) -> bool:
    digits = extract_digits(value)
    return len(digits) >= 13 and passes_luhn(digits)


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "I": lambda: rng.randint(3, 6),
        "O": lambda: rng.randint(0, rng.choice([9, 255, 255])),
        "H": lambda: f"{rng.getrandbits(rng.choice([8, 16, 16])):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))),
        "Y": lambda: rng.randint(1950, 2040),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
    }
    return re.sub("[#NIOHWYMD]", lambda match: str(generators[match[0]]()), template)
