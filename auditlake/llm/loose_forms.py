"""Examples of personal data in loose notation, and of text that only resembles it.

All values made here are invented.  Known finds are rewritten the same way, so that
the examples also have the surroundings and number formats of the texts at hand.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from dataclasses import dataclass

#: Invented examples of each kind, and as many decoys.
PER_KIND = 1_200

PHONES = ["+1 (###) ###-####", "+1 ###-###-####", "+49 ## #######", "+49 ### ########", "+33 # ## ## ## ##", "+34 ### ### ###",
          "+44 ## #### ####"]
#: Dates, ranges, amounts, versions, book and order numbers, lists and decimals.
NUMBERS = ["20##-0#-1# 1#", "20##-1#-2#", "1#.0#.20##", "0#/1#/20##", "19##-20##", "19## 19## 20##", "##.###.###", "## ### ###",
           "#.########", "###.######", "#.#.##.#.#.#", "978-#-##-######-#", "########", "##########", "############",
           "## ## ## ## ##", "1# 2# 3# 4#", "#### #### ####", "###.###.###.###.###", "#-#-#-#-#-#-#", "20##0#1#", "20##0#1#1#2#"]
WORDS = ["meet", "lunch", "price", "open", "sold", "via", "seen", "we", "noon", "home", "work", "night", "the", "school"]
#: Words that announce personal data, or other numbers.
LEADS = {"email": ["mail ", "contact: "], "ip": ["ip ", "address "], "card": ["card ", "card no. "],
         "phone": ["call ", "phone: ", "tel. ", "fax "], None: ["order ", "no. ", "id ", "in ", "version ", "total "]}


@dataclass
class Example:
    """A value in its surroundings; ``kind`` is empty for a decoy."""

    kind: str
    before: str
    value: str
    after: str


def _filled(rng: random.Random, shape: str) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), shape)


def _checksum(digits: str) -> int:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10


def _email(rng: random.Random) -> str:
    name = rng.choice(["anna", "j.smith", "info", "sales.team", "k_lee"]) + rng.choice(["", str(rng.randrange(100))])
    return f"{name}@{rng.choice(['mail.', '', 'mx1.'])}example{rng.choice(['', '-shop', '2'])}.{rng.choice(['com', 'org', 'de', 'co.uk'])}"


def _card(rng: random.Random) -> str:
    digits = _filled(rng, rng.choice(["4" + "#" * 14, "5" + "#" * 14, "37" + "#" * 12]))
    return digits + str(-_checksum(digits + "0") % 10)


MAKE: dict[str, Callable[[random.Random], str]] = {
    "email": _email, "card": _card,
    "ip": lambda rng: ".".join(str(rng.randrange(256)) for _ in range(4)),
    "phone": lambda rng: _filled(rng, rng.choice(PHONES)),
}


def loosened(rng: random.Random, kind: str, value: str) -> str:
    """A strictly written value in another notation."""
    if kind == "email":
        name, host = value.split("@")
        at, dot = rng.choice([(" (at) ", "."), ("(at)", "."), (" [at] ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" {at} ", "."),
                              (" at ", " dot "), (" @ ", "."), ("@", "(dot)"), (" AT ", " DOT ")])
        if "(" in at and rng.random() < 0.2:
            host = host.split(".")[0]
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", "(.)", "[dot]", " (dot) ", " . ", " dot "]))
    if kind == "card":
        digits = re.sub("[^0-9]", "", value)
        cuts = [4, 10] if len(digits) == 15 else range(4, len(digits), 4)
        parts = [digits[a:b] for a, b in zip([0, *cuts], [*cuts, len(digits)])]
        return rng.choice(["", " ", "-", ".", "/", "  ", " - ", "_"]).join(parts)
    country, rest = re.match(r"\+([0-9]*)[\x20.-]*(.*)", value).groups()
    home = rest if country == "1" or not rest else "0" + rest if rest[0] != "(" else "(0" + rest[1:]
    out = rng.choice([value[1:], f"00{value[1:]}", home, home, home]) if rest else rng.choice([country, f"00{country}"])
    gap = rng.choice([None, None, " ", ".", "-", "/", ""])
    return out if gap is None else re.sub("[^0-9]+", gap, out).strip(gap or " ")


def _decoy(rng: random.Random, kind: str) -> str:
    if kind == "email":
        a, b = rng.choice(WORDS), rng.choice(WORDS)
        return rng.choice([f"{a} @ {b}", f"{a} @{b}", f"{a}@{b}", f"{a} @ {rng.randrange(1, 99)}.{rng.randrange(10, 99)}",
                           f"{rng.randrange(1, 99)} @ {rng.randrange(1, 99)}", f"{a} @ {rng.randrange(1, 12)}"])
    if kind == "ip":
        return loosened(rng, "ip", ".".join(str(rng.randrange(256, 1000) if i == 2 else rng.randrange(1000)) for i in range(4)))
    if kind == "card":
        digits = _card(rng)
        return loosened(rng, "card", digits[:-1] + str((int(digits[-1]) + rng.randrange(1, 10)) % 10))
    return _filled(rng, rng.choice(NUMBERS))


def examples(finds: list[tuple[str, str, str]], seed: int = 1) -> list[Example]:
    """Shuffled examples and decoys; ``finds`` has the kind, value and text before it of known finds."""
    rng = random.Random(seed)
    out = [Example(kind, re.sub(r"[0-9@+(]+", "", before), loosened(rng, kind, value), rng.choice(["", ".", ", and", " or"]))
           for kind, value, before in finds]
    for kind, make in MAKE.items():
        for own in [True, False] * PER_KIND:
            lead = rng.choice(["", "", *LEADS[kind if own or rng.random() < 0.25 else None]])
            value = loosened(rng, kind, make(rng)) if own else _decoy(rng, kind)
            out.append(Example(kind if own else "", lead, value, rng.choice(["", ".", ", and", " or"])))
    rng.shuffle(out)
    return out
