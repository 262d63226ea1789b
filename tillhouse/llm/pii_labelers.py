"""PII detection patterns and the noisy labelers that vote on candidate spans."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers.
GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima François George Hans Isabel Jane James Javier Jean Jennifer John
    José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Maria María Marie
    Mark Mary Michael Michel Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Peter Pierre
    Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()
STREET_TYPES = (
    "Avenue Ave Boulevard Court Drive Lane Place Road Rd Square Street St Way".split()
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton web yahoo".split()
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
CARD_ISSUERS = "2[2-7] 3[47] 4 5[1-5] 6011 65".split()
CALLING_CODES = "1 33 34 39 44 49 52 55 61 81 86 91".split()
ORGANISATIONS = (
    "Airport Bank Church Company Foundation Hospital Inc License Ltd University".split()
)
SALUTATIONS = (
    "Dear Dr Frau Hello Herr Hi Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora".split()
)
# Context words indicating that the following number is not PII.
NEGATIVE_CUES = (
    "build checksum commit invoice isbn order release section sku version".split()
)


def passes_luhn(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn check digit."""
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    doubled = transform(digits, lambda digit, i: digit * (1 + i % 2))
    total = aggregate(
        doubled, lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
    )
    return when(
        length(_extract_digits(value)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Check that an IBAN has valid mod-97 check digits."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    return aggregate(numbers, lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class SpanDetector:
    """A regex that finds candidate spans of one kind, with the labeling rules for that kind."""

    kind: str
    pattern: str
    needs: str
    """A cheap prefilter regex. Text that fails it cannot match ``pattern``."""
    cues: str
    """Context words that precede this kind of span, as a regex alternation."""
    check: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    is_base: bool = False
    """Whether a match that passes ``check`` counts as PII regardless of the labeler votes."""


_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_NAME_PART = rf"(?!{_regex_alternation(SALUTATIONS)}[ .])\p{{Lu}}\p{{Ll}}++"

# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear-time
# and avoid stack overflows.
DETECTORS = (
    SpanDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact|correo|courriel|e-?mail|write to",
        check=isnotnull,
        gazetteer=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.",
        is_base=True,
    ),
    SpanDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        cues="address|client|host|ip|login|server",
        check=_regex_matcher(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
        ),
        is_base=True,
    ),
    SpanDetector(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        needs="[0-9]",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        check=passes_luhn,
        gazetteer=f"^{_regex_alternation(CARD_ISSUERS)}",
        is_base=True,
    ),
    SpanDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        cues=_PHONE_CUES,
        check=_has_phone_length,
        gazetteer=rf"^\+{_regex_alternation(CALLING_CODES)}",
        is_base=True,
    ),
    SpanDetector(
        "phone",
        r"(?=[(0-9])(?<![0-9+])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-][0-9]{4}\b",
        needs="[0-9]",
        cues=_PHONE_CUES,
    ),
    SpanDetector(
        "national_id",
        r"[0-9](?<![0-9]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}\b",
        needs="[0-9]",
        cues="social security|ssn|tax id",
        check=_regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    SpanDetector(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        needs="[0-9]",
        cues="account|compte|cuenta|iban|konto",
        check=passes_mod_97,
        gazetteer=f"^{_regex_alternation(IBAN_COUNTRIES)}",
    ),
    SpanDetector(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        needs="[0-9]",
        cues="bearer|key|password|secret|token",
        gazetteer=f"^{_regex_alternation(KEY_PREFIXES)}",
    ),
    SpanDetector(
        "address",
        r"[0-9](?<!\w{2})[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        needs="[0-9]",
        cues="address|lives at|ship to",
        gazetteer=rf" {_regex_alternation(STREET_TYPES)}$",
    ),
    SpanDetector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}}){_NAME_PART}(?: {_NAME_PART}){{1,2}}",
        needs=r"\p{Ll} \p{Lu}",
        cues=rf"(?:{_regex_alternation(SALUTATIONS)}\.?|name(?: is|:)|signed by)(?= $)",
        gazetteer=rf"(?:^| ){_regex_alternation(GIVEN_NAMES)} ",
    ),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))

# Prior accuracy of each labeler, before fitting to the corpus.
PRIOR_RELIABILITIES = {
    "format": 0.9,
    "placeholder": 0.95,
    "fragment": 0.95,
    "gazetteer": 0.75,
    "organisation": 0.9,
    "cue": 0.85,
    "counter_cue": 0.95,
}


def dispatch_by_detector(build_expr: Callable[[SpanDetector], Column | None]) -> Column:
    """Select the expression for the detector index in the ``finder`` column, or null if it has none."""
    branches = ((i, build_expr(detector)) for i, detector in enumerate(DETECTORS))
    return coalesce(
        *(when(col("finder") == i, expr) for i, expr in branches if expr is not None)
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for not PII, 0 to abstain.

    Expects the columns ``finder`` and ``value``, and the surrounding text in ``before`` and ``after``.
    """
    value = col("value")
    before = col("before")
    after = col("after")

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})[^\n]{{0,16}}\z")

    is_well_formed = dispatch_by_detector(
        lambda detector: detector.check and detector.check(value)
    )
    in_gazetteer = dispatch_by_detector(
        lambda detector: detector.gazetteer and value.rlike(detector.gazetteer)
    )
    is_placeholder = value.rlike(
        r"^\W*+(\w)(?:\W*+\1)++$|(?i)example|xxxx|\b(\p{L}++) \2\b"
    )
    is_fragment = before.rlike(r"(?:\w|[0-9][.-])\z") | after.rlike(
        r"^(?:\w|[.-][0-9])"
    )
    votes = {
        "format": is_well_formed.cast("int") * 2 - 1,
        "placeholder": -is_placeholder.cast("int"),
        "fragment": -is_fragment.cast("int"),
        "gazetteer": in_gazetteer.cast("int"),
        "organisation": -value.rlike(rf"\b{_regex_alternation(ORGANISATIONS)}\b").cast(
            "int"
        ),
        "cue": dispatch_by_detector(
            lambda detector: is_preceded_by(detector.cues)
        ).cast("int"),
        "counter_cue": -is_preceded_by(_regex_alternation(NEGATIVE_CUES)).cast("int"),
    }
    return {name: coalesce(votes[name], lit(0)) for name in PRIOR_RELIABILITIES}
