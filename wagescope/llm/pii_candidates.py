"""Spans that may be personal data, and the features by which a model judges them. All of it is native expressions.

Every generator scans the whole text on its own, so candidates overlap. The patterns begin only where a run of their
characters begins and never backtrack far, which keeps a scan linear and Java's stack flat on any text.
"""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    flatten,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from wagescope.llm.array_expressions import let, prefix_scan

CONTEXT_CHARACTERS = 32


class CandidateGenerator(NamedTuple):
    """Proposes the leftmost matches of a pattern that do not overlap each other.

    With a ``check``, matches that pass it are personal data for certain, and the others are dropped. Without one, the
    model decides, helped by whether one of the ``cues`` comes shortly before. No text has a match unless it holds one
    of the ``signs``, or else a digit, so most texts are spared most scans.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...] = ()
    check: Callable[[Column], Column] | None = None
    cues: str = ""


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _count(value: Column, characters: str) -> Column:
    return length(regexp_replace(value, f"[^{characters}]+", ""))


def _is_card_number(value: Column) -> Column:
    """Whether there are 12 to 19 digits that pass the Luhn check."""

    def passes(backward: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            weighed = (F.ascii(substring(backward, place, lit(1))) - ord("0")) * (
                2 - place % 2
            )
            return total + when(weighed > 9, weighed - 9).otherwise(weighed)

        total = aggregate(sequence(lit(1), length(backward)), lit(0), add)
        return when(length(backward).between(12, 19), total % 10 == 0).otherwise(False)

    return let(reverse(_digits(value)), passes)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_iban(value: Column) -> Column:
    """Whether the letters and digits pass the IBAN check."""

    def passes(code: Column) -> Column:
        def add(remainder: Column, place: Column) -> Column:
            number = conv(
                substring(code, (place + 3) % length(code) + 1, lit(1)), 36, 10
            ).cast("int")
            return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

        remainder = aggregate(sequence(lit(1), length(code)), lit(0), add)
        return when(
            code.rlike(r"\A[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\z"), remainder == 1
        ).otherwise(False)

    return let(replace(value, lit(" "), lit("")), passes)


_AT = r"(?:@| ?(?:\[(?:at|AT)\]|\((?:at|AT)\)) ?| (?:at|AT) (?=[\p{L}\p{N}-]{1,63}+ (?:dot|DOT) ))"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_NAME = r"\p{Lu}[\p{L}'-]{1,30}+"

# In the order in which spans with the same start are listed. Those with a check come first.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        signs=("@",),
        check=lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: length(_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "mailbox",
        rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++{_AT}[\p{{L}}\p{{N}}-]++(?:{_DOT}[\p{{L}}\p{{N}}-]++)++",
        signs=("@", "[at]", "[AT]", "(at)", "(AT)", " dot ", " DOT "),
        cues="mail|contact|write|reach",
    ),
    CandidateGenerator(
        "network_address",
        r"(?<![\w:-])[0-9A-Fa-f]{1,4}(?:(?:::?|-)[0-9A-Fa-f]{1,4}){2,7}+(?![\w:])",
        cues="ip|ipv6|mac|host|device|client",
    ),
    CandidateGenerator(
        "card_number",
        r"(?<![0-9A-Za-z])(?:[0-9]{12,19}+|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5})"
        r"(?![0-9A-Za-z])",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?)?[0-9]{2,12}+(?:[ ./-][0-9]{2,8}+){0,4}+(?<=[0-9 ./)-]{7})(?!\w)",
        cues="phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?)(?![\w-])",
        cues="ssn|social security|passport|tax id|identity|insurance",
    ),
    CandidateGenerator(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        cues="iban|account|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "birth_date",
        rf"(?<![\w./-])(?:[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{2,4}}|[0-9]{{1,2}} {_MONTH} [0-9]{{4}}"
        rf"|{_MONTH} [0-9]{{1,2}}, [0-9]{{4}})(?!\w)",
        cues="born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    CandidateGenerator(
        "street_address",
        rf"(?<!\w)[0-9]{{1,5}}(?: {_NAME}){{1,3}} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Way)\b",
        cues="address|lives?|living|home|ship|deliver",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])[\w/+-]{20,}+|(?<=[=:]|[=:][ \"']|[=:] [\"'])(?=[^\s\"'0-9]{0,64}+[0-9])"
        r"[^\s\"']{6,128}+",
        cues="password|passwd|pwd|passwort|secret|token|key|apikey|bearer",
    ),
    CandidateGenerator(
        "person",
        rf"(?=\p{{Lu}})(?<=\b(?:Mr|Mrs|Ms|Dr|Prof)\.? |[Nn]ame is |[Nn]ame: |Dear ){_NAME}(?: {_NAME}){{0,2}}",
        signs=("Mr", "Ms", "Dr", "Prof", "me is ", "me: ", "Dear "),
        cues="mr|mrs|ms|dr|prof|my name|full name",
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)
VALIDATED_KINDS = tuple(generator.kind for generator in GENERATORS if generator.check)

# Words that announce the number of a thing, and those that follow an amount.
NON_PII_CUES = "order|invoice|isbn|sku|serial|tracking|version|build|commit|checksum|sha|hash|ticket|part|file|model"
UNITS = "%|usd|eur|dollars|euros|km|kg|bytes|units|people"


def extract_candidates(text: Column) -> Column:
    """An array of ``kind`` (a position in ``KINDS``), ``start``, ``end``, ``value``, ``before`` and ``after``.

    Offsets count code points from 0, and the end is exclusive. The context stops at a neighbour of the same kind.
    """

    def scans(has_digit: Column) -> Column:
        def may_match(generator: CandidateGenerator) -> Column:
            return (
                reduce(operator.or_, map(text.contains, generator.signs))
                if generator.signs
                else has_digit
            )

        return array(
            *(
                when(may_match(own), _scan(text, kind, own.pattern))
                for kind, own in enumerate(GENERATORS)
            )
        )

    return flatten(
        transform(
            F.filter(let(text.rlike("[0-9]"), scans), isnotnull), _locate_candidates
        )
    )


def passes_validation(candidate: Column) -> Column:
    """The verdict of the check of the candidate's generator, or null if it has none."""
    checks = (
        (kind, generator.check)
        for kind, generator in enumerate(GENERATORS)
        if generator.check
    )
    return coalesce(
        *(
            when(candidate["kind"] == kind, check(candidate["value"]))
            for kind, check in checks
        )
    )


def features(candidate: Column) -> Column:
    """An array of numbers about a candidate's format and context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    judged = [
        (number, generator)
        for number, generator in enumerate(GENERATORS)
        if not generator.check
    ]
    of_format = [
        *(kind == number for number, _ in judged),
        length(value),
        *(
            _count(value, characters)
            for characters in ("0-9", r"\p{Lu}", r"\p{Ll}", " ", ".", r"\-", ":", "/")
        ),
        _is_card_number(value),
        _is_iban(value),
        value.rlike(r"^\(?[0-9]{3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}$"),
        value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        value.rlike("^(?:AKIA|ASIA|AIza|gh[opsu]_|sk[_-]|xox[abp]-)"),
        value.rlike("^[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}$|::"),
        value.rlike(" (?:St|Rd|Way|Court|Drive)$"),
    ]
    of_context = [
        coalesce(
            *(
                when(kind == number, _contains_keyword(before, generator.cues))
                for number, generator in judged
            )
        ),
        _contains_keyword(before, NON_PII_CUES),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike("[#$€£] ?$"),
        after.rlike(rf"(?i)^ ?(?:{UNITS})(?![\p{{L}}%])"),
    ]
    return array(*(feature.cast("double") for feature in of_format + of_context))


def _contains_keyword(context: Column, words: str) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")


def _scan(text: Column, kind: int, pattern: str) -> Column:
    """The ``values`` that match a pattern and the ``gaps`` around them, or null if there are none."""

    def with_gaps(values: Column) -> Column:
        found = struct(
            lit(kind).alias("kind"),
            values.alias("values"),
            split(text, pattern).alias("gaps"),
        )
        return when(size(values) > 0, found)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _locate_candidates(scan: Column) -> Column:
    """The candidates of one scan. Their offsets are the running lengths of the gaps and the values."""
    values, gaps = scan["values"], scan["gaps"]

    def describe(end: Column, number: Column) -> Column:
        return struct(
            scan["kind"].alias("kind"),
            (end - length(values[number])).alias("start"),
            end.alias("end"),
            values[number].alias("value"),
            right(gaps[number], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[number + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    steps = transform(
        values, lambda value, number: length(gaps[number]) + length(value)
    )
    return transform(prefix_scan(steps, operator.add), describe)
