"""Synthetic labelled lines for training the PII model, generated entirely from templates and random characters.

In a format string, ``#`` is a digit, ``^`` an uppercase letter, ``~`` a hex digit and ``*`` a letter or digit. A name
in braces refers to one of the field generators of ``_ExampleGenerator``.
"""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

from tablewright.llm.pii_features import NAME_CUES
from tablewright.llm.pii_patterns import Span, passes_luhn

Example = tuple[str, list[Span]]


class _MentionTemplate(NamedTuple):
    """Value formats and the cue phrases that precede them, both ``|``-separated. An empty cue means no prefix."""

    kind: str | None
    cues: str
    formats: str


_DATE_FORMATS = "{year}-{month}-{day}|{day}.{month}.{year}|{month}/{day}/{year}|{day} {Month} {year}|{Month} {day}, {year}"
_HEX_40, _HEX_32 = "~" * 40, "~" * 32

_PII_TEMPLATES = (
    _MentionTemplate(
        "email",
        "|||email:|contact|write to|mail",
        "{word}@{word}.{tld}|{word}.{word}@{word}.{tld}|{Word}.##@{word}#.{word}.{tld}"
        "|{word}_{word}#@{word}-{word}.{tld}|{word}+{word}@{word}.co.uk"
        "|{word} [at] {word} [dot] {tld}|{word}(at){word}.{tld}|{word}.{word}[at]{word}.{tld}",
    ),
    _MentionTemplate(
        "ip",
        "|||IP|host|from|server at",
        "{byte}.{byte}.{byte}.{byte}|{byte}.{byte}.{byte}.{byte}"
        "|2###:~~~~:~~~~:~~~:~~~~:~~~~:~~~:~~~#|fe80::~~~~:~~~~:~~~#",
    ),
    _MentionTemplate(
        "card",
        "|||card|card number:|Visa|paid with",
        "{card}|################|#### #### #### ####|####-####-####-####|3### ###### #####",
    ),
    _MentionTemplate(
        "phone",
        "|||call|phone:|Tel.|mobile|fax",
        "+# (###) ###-####|+## ## #### ####|+## ### #######|+## # ## ## ## ##|+###########|+#-###-###-####"
        "|(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##",
    ),
    _MentionTemplate(
        "phone",
        "call|phone:|Tel.|Telefon|mobile|fax",
        "##########|0### #######|###-####|### ### ###|0##/#######",
    ),
    _MentionTemplate(
        "address",
        "||lives at|address:|ship to",
        "{count} {Word} {Street}|{count} {Word} {Word} {Street}|{count} rue {Word}"
        "|Calle {Word} {count}|{Word} Straße {count}",
    ),
    _MentionTemplate(
        "birth_date",
        "born|born on|DOB:|date of birth:|birthday|geboren am|né le|nacido el",
        _DATE_FORMATS,
    ),
    _MentionTemplate(
        "iban",
        "||IBAN|IBAN:|account|transfer to",
        "^^## #### #### #### #### ##|^^## ^^^^ #### #### #### ##|^^## #### #### #### #### ####|^^####################",
    ),
    _MentionTemplate(
        "name",
        "|".join([*NAME_CUES, "Mr.", "Mrs.", "Ms.", "Dr.", "Prof."]),
        "{Word}|{Word} {Word}|{Word} {Word}-{Word}",
    ),
    _MentionTemplate("national_id", "||SSN|SSN:|social security number", "###-##-####"),
    _MentionTemplate(
        "national_id",
        "SSN|passport|passport no.|DNI|tax id|insurance number",
        "#########|^########|########^|^^######^",
    ),
    _MentionTemplate(
        "secret",
        'token =|token = "|api_key = "|key:|secret=|secret: "|password:|password = "|Bearer',
        f"{_HEX_40}|{_HEX_32}|*******#****************|{{Word}}##*#|***#******",
    ),
    _MentionTemplate(
        "secret", "|key", f"AKIA^^#^^^#^^^^#^^^^|ghp_#{'*' * 35}|sk-#{'*' * 31}"
    ),
)

# Hard negatives: values that contain digits, symbols or uppercase letters but are not PII.
_NON_PII_TEMPLATES = (
    _MentionTemplate(
        None,
        "|on|since|updated|published on|am|le|el",
        f"{_DATE_FORMATS}|{{year}}|{{year}}-{{year}}|##:##|##:##:##",
    ),
    _MentionTemplate(
        None,
        "|version|Version|release|v|section|BY-NC",
        "#|#.#|#.#.#|#.##.#|v#.#|#.#.#-rc#|#.#.####.###|9##.3##.#.##",
    ),
    _MentionTemplate(
        None,
        "||about|page|only|of",
        "{count}|{count} {word}|##%|$#,###.##|#.###|#,###,###|##-##|# # ## #|### ###|#####",
    ),
    _MentionTemplate(
        None,
        "|Chapter|Figure|Table|Room|Top",
        "{count}|{count} {Word}|{count} {Word} {word}|{count}. {Word} {Word}",
    ),
    _MentionTemplate(
        None,
        "order|order no.|invoice|ISBN|serial|tracking|ticket|item|ref",
        "######|########|##########|############|################|978-#-###-#####-#|^^-####-###|^^^####",
    ),
    _MentionTemplate(
        None,
        "||commit|sha|checksum|hash =|md5:|build",
        f"{_HEX_40}|{_HEX_32}|~~~#~~~|~~~~~~~#-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
    _MentionTemplate(
        None,
        "",
        "{word}#|^#|^^##|{word}_##|#{word}|{word}####|#######|##########|#############|@{word}|# @ $#.##|[##]",
    ),
    _MentionTemplate(
        None,
        "Dear|Miss|name is|Frau|Herr|token|key|password|call|born|card",
        "{word}|{word} {word}|{count}|{word} {count}",
    ),
    _MentionTemplate(
        None,
        "Dear",
        "Sir|Madam|Customer|Reader|Readers|Friends|Team|All|Colleagues|Diary",
    ),
)

_FUNCTION_WORDS = """the of and to a in is it that for on with as at by from this was or be der die das und ist mit
    von zu le la les de et un une des en el los y que por con se""".split()
_MONTHS = "January February March April May June July August September October November December".split()
_STREET_SUFFIXES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court".split()
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}|[#^~*]")


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate lines of filler text with one or two PII or non-PII mentions each, paired with their PII spans."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, seed: int):
        self._random = rng = random.Random(seed)
        self._fields = {
            "word": self._word,
            "Word": lambda: self._word().title(),
            "tld": lambda: rng.choice(["com", "org", "net", "de", "fr", "io"]),
            "byte": lambda: str(rng.randrange(256)),
            "count": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
            "year": lambda: str(rng.randint(1930, 2030)),
            "month": lambda: f"{rng.randint(1, 12):02}",
            "day": lambda: f"{rng.randint(1, 28):0{rng.randint(1, 2)}}",
            "Month": lambda: rng.choice(_MONTHS),
            "Street": lambda: rng.choice(_STREET_SUFFIXES),
            "card": self._card,
        }

    def example(self) -> Example:
        rng = self._random
        line, spans = self._filler(), []
        for _ in range(rng.randint(1, 2)):
            template = rng.choice(rng.choice([_PII_TEMPLATES, _NON_PII_TEMPLATES]))
            cue = rng.choice(template.cues.split("|"))
            value = self._filled(rng.choice(template.formats.split("|")))
            line += cue + ("" if not cue or cue.endswith('"') else " ")
            if template.kind:
                spans.append(Span(template.kind, len(line), len(line) + len(value)))
            line += (
                value
                + '"' * cue.endswith('"')
                + f"{self._punctuation()} {self._filler()}"
            )
        return line.rstrip(), spans

    def _filled(self, value_format: str) -> str:
        def fill_placeholder(match: re.Match) -> str:
            return (
                self._fields[match[1]]()
                if match[1]
                else self._random.choice(_PLACEHOLDER_CHARSETS[match[0]])
            )

        return _PLACEHOLDER_PATTERN.sub(fill_placeholder, value_format)

    def _word(self) -> str:
        rng = self._random
        return "".join(
            rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    def _card(self) -> str:
        digits = self._filled("#" * 15)
        return next(
            digits + check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )

    def _punctuation(self) -> str:
        rng = self._random
        noise = rng.choice(["", " "]) + rng.choice(string.punctuation) * rng.randint(
            1, 3
        )
        return rng.choices(["", ",", ".", noise], [14, 2, 2, 2])[0]

    def _filler(self) -> str:
        rng = self._random
        words = [
            rng.choice([rng.choice(_FUNCTION_WORDS), self._word()])
            for _ in range(rng.randint(0, 4))
        ]
        cased_words = (
            rng.choices([word, word.title(), word.upper()], [20, 2, 1])[0]
            for word in words
        )
        return "".join(f"{word}{self._punctuation()} " for word in cased_words)
