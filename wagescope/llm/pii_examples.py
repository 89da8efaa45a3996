"""Synthetic labelled sentences for training the PII span model when a corpus has no labelled spans.

All names, numbers and keys are randomly generated. A value counts as PII either by its format alone, or only after a
context prefix. The same formats also appear as non-personal identifiers and quantities, as negative examples.
"""

import json
import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

EXAMPLE_COUNT = 4_000
SCHEMA = "text: string, spans: array<struct<kind: string, start: int, end: int>>"


class Formats(NamedTuple):
    """The unambiguous formats, context-dependent formats and context prefixes for one kind of PII."""

    telling: tuple[str, ...]
    ambiguous: tuple[str, ...]
    introductions: tuple[str, ...]


# In a format, each of these placeholders is replaced by a random character. "~" is a word, "^" a name, "!" a Luhn
# check digit and "??" the IBAN check digits.
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

FORMATS = {
    "mailbox": Formats(
        (
            "~.##@~.com",
            "~é.~@~#.~.org",
            "~ [at] ~ [dot] net",
            "~(at)~.de",
            "~ at ~ dot com",
            "ñ~@~.es",
        ),
        (),
        ("e-mail: ", "contact ", "write to "),
    ),
    "network_address": Formats(
        (
            "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%#",
            "fe80::%%%%:%%%#",
            "%#:%%:%%:%%:%%:%%",
            "%#-%%-%%-%%-%%-%%",
        ),
        (),
        ("client IP ", "MAC address ", "host: "),
    ),
    "card_number": Formats(
        (
            "4##############!",
            "5###.####.####.###!",
            "4### #### #### ###!",
            "37##-######-####!",
            "###############!",
        ),
        (
            "################",
            "#### #### #### ####",
            "#############",
            "##################",
        ),
        ("card number ", "Visa: ", "my credit card is ", "tarjeta "),
    ),
    "local_phone": Formats(
        ("(###) ###-####", "###-###-####", "###.###.####"),
        (
            "##########",
            "0## #######",
            "### ####",
            "0# ## ## ## ##",
            "###-####",
            "0###/######",
            "## ### ###",
        ),
        ("phone: ", "call me on ", "Tel. ", "mobile number ", "Telefon "),
    ),
    "national_id": Formats(
        ("###-##-####",),
        ("#########", "### ## ####", "&########", "&&######&"),
        ("SSN ", "social security number: ", "passport no. ", "tax ID "),
    ),
    "bank_account": Formats(
        (
            "DE?? #### #### #### #### ##",
            "GB??&&&&##############",
            "ES??" + " ####" * 5,
            "NL??&&&&##########",
        ),
        ("&&## #### #### ####", "&&##&&##&&######"),
        ("IBAN ", "account: ", "Konto "),
    ),
    "birth_date": Formats(
        (),
        (
            "19##-0#-1#",
            "1#.0#.19##",
            "#/2#/20##",
            "1# March 19##",
            "June 2#, 19##",
            "20##-1#-2#",
        ),
        ("born on ", "date of birth: ", "DOB ", "geboren am "),
    ),
    "street_address": Formats(
        ("### ^ Street", "## ^ ^ Avenue", "#### ^ Road", "# ^ Lane", "### ^ Boulevard"),
        ("## ^ St", "### ^ Way", "# ^ ^ Drive"),
        ("lives at ", "address: ", "ship to "),
    ),
    "secret": Formats(
        (
            "AKIA" + "&#&&" * 4,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
            "xoxb-" + "#" * 12 + "-" + "*" * 24,
        ),
        (
            "#" + "%" * 39,
            "#" + "%" * 31,
            "#" + "%" * 17,
            "#" + "*" * 23,
            "^##~",
            "*" * 9 + "#",
            "#" * 16,
        ),
        (
            'token = "',
            "password: ",
            "password=",
            "api_key=",
            "secret = '",
            "Authorization: Bearer ",
        ),
    ),
    "person": Formats(
        (),
        ("^", "^ ^", "^ ^ ^"),
        ("Mr. ", "Mrs ", "Dr. ", "my name is ", "Full name: "),
    ),
}

# Hard negatives: formats that match a candidate generator but are never PII, and contexts for non-personal values.
NON_PII_FORMATS = (
    "1#:##:##",
    "#.##.##",
    "19##-20##",
    "### ### ###",
    "##-##-##",
    "~/~/~/~#/~",
    "#.###.###",
)
NON_PII_TEMPLATES = (
    *(
        "order {}",
        "invoice no. {}",
        "ISBN {}",
        "SKU: {}",
        "serial number {}",
        "tracking code {}",
        "ticket #{}",
    ),
    *(
        "version {}",
        "commit {}",
        "sha1={}",
        "checksum: {}",
        "the file name is {}",
        "model name: {}",
        "Dear {}",
    ),
    *("$ {}", "{} USD", "{} bytes", "{} units", "count = {}", "size: {}"),
)


def example_sentences(
    spark: SparkSession, count: int = EXAMPLE_COUNT, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of ``text`` and ground-truth ``spans``, parsed from one literal to avoid Python workers."""
    rng = random.Random(seed)
    examples = json.dumps([_generate_example(rng) for _ in range(count)])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(examples), f"array<struct<{SCHEMA}>>"))
    )


def _generate_example(rng: random.Random) -> dict:
    kind, formats = rng.choice(list(FORMATS.items()))
    pii_templates = [
        prefix + "{}" + re.sub("[^\"']", "", prefix) for prefix in formats.introductions
    ]
    cases = [
        (formats.telling, ["{}"], True),
        (formats.telling + formats.ambiguous, pii_templates, True),
        (formats.ambiguous, ["{}"], False),
        (formats.ambiguous, NON_PII_TEMPLATES, False),
        (NON_PII_FORMATS, ["{}", rng.choice(NON_PII_TEMPLATES)], False),
    ]
    patterns, templates, is_pii = rng.choice([case for case in cases if case[0]])
    value = _fill_placeholders(rng, rng.choice(patterns))
    prefix, _, suffix = rng.choice(templates).partition("{}")
    before = _fill_placeholders(rng, "~ " * rng.randint(0, 5)) + prefix
    after = suffix + _fill_placeholders(rng, rng.choice(["", ".", ", ~ ~", " ~ ~ ~."]))
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
        if is_pii
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _fill_placeholders(rng: random.Random, pattern: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char not in "~^":
            return rng.choice(PLACEHOLDER_CHARSETS.get(char, char))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if char == "^" else word

    value = "".join(map(expand_placeholder, pattern))
    if "!" in value:
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        total = sum(
            sum(divmod(digit * (2 - position % 2), 10))
            for position, digit in enumerate(digits)
        )
        return value.replace("!", str(-total % 10))
    if "??" in value:
        rearranged = f"{value[4:]}{value[:2]}00".replace(" ", "")
        return value.replace(
            "??",
            f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02}",
        )
    return value
