"""Patterns for candidate PII spans, and the regex, gazetteer and context labelers that vote on them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.llm import gazetteers
from tastemill.llm.expressions import any_of, array_sum, let

# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = [
    "validator",
    "layout",
    "filler",
    "listed_start",
    "listed_end",
    "harmless",
    "cue",
    "counter_cue",
]

# Positional span features that no labeler uses. The classifier learns their weights.
FEATURES = ["after_label", "opens_sentence", "closes_line"]

_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"
_FILLER = r"^\W*+(\d)(?:\W*+\1)++\z|^(\S++) \2\z"


@dataclass(frozen=True)
class PiiKind:
    """Detection and labeling rules for one kind of PII. Labelers with no configured pattern abstain.

    ``pattern`` extracts candidates only from texts that match ``sign``, a cheap prefilter that skips most texts.
    For a ``base`` kind, candidates that pass the ``validator`` are treated as PII regardless of the other votes.
    """

    name: str
    pattern: str
    sign: str | None = "[0-9]"
    base: bool = False
    validator: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed_start: str | None = None
    listed_end: str | None = None
    harmless: str | None = None
    cues: str = ""

    def votes(self, match: Column) -> Column:
        """Return the labelers' votes for a match, in ``LABELERS`` order."""

        def vote(pattern: str | None, label: int) -> Column:
            return (
                match.value.rlike(pattern).cast("int") * label if pattern else F.lit(0)
            )

        has_cue = match.before.rlike(
            rf"(?iU)\b{any_of(self.cues)}\b(?:\W{{1,3}}\w{{1,6}}\b){{0,2}}\W{{0,4}}\z"
        )
        negative_cue_pattern = rf"(?iU)\b{any_of(gazetteers.NEGATIVE_CUES)}\b(?: n(?:o|r|umber))?\W{{1,4}}\z"
        is_inside_token = match.before.rlike(
            r"(?U)(?:[\w/]|\d[.,-])\z"
        ) | match.after.rlike(r"(?U)^(?:\w|[.,-]\d)")
        return F.array(
            (
                self.validator(match.value).cast("int") * 2 - 1
                if self.validator
                else F.lit(0)
            ),
            vote(self.layout and rf"^(?:{self.layout})\z", 1),
            vote(_FILLER, -1),
            vote(self.listed_start and f"^{self.listed_start}", 1),
            vote(self.listed_end and rf"{self.listed_end}\z", 1),
            vote(self.harmless, -1),
            has_cue.cast("int"),
            -(match.before.rlike(negative_cue_pattern) | is_inside_token).cast("int"),
        )


def features(match: Column) -> Column:
    """Return the ``FEATURES`` of a match as an array of 0/1 indicators."""
    indicators = (
        match.before.rlike(r"[:=]\s{0,3}\z"),
        match.before.rlike(r"(?:^|[.!?] |\n)\z"),
        match.after.rlike(r"^[.,;]?(?:\n|\z)"),
    )
    return F.array(*(indicator.cast("int") for indicator in indicators))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, i: Column) -> Column:
            return (
                F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        checksum = array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit))
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10)
        return F.concat(remainder.cast("string"), number).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


# Quantifiers are possessive and matches begin only at the start of a run, so long runs take linear time and no stack.
KINDS = [
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        base=True,
        validator=lambda value: F.lit(True),
        layout=r"[A-Za-z]++[._][A-Za-z0-9]++@.*",
        listed_end=rf"@{any_of(gazetteers.MAIL_PROVIDERS)}\.[a-z.]++",
        harmless=f"^{any_of(gazetteers.ROLE_MAILBOXES)}@",
        cues="contact correo courriel e-?mail mail write",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        base=True,
        validator=_is_ip_address,
        harmless=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        cues="address adresse client dirección host ip",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        base=True,
        validator=_is_card_number,
        layout=r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
        listed_start=rf"(?=(?:\D?\d){{13,19}}\z){any_of(gazetteers.CARD_PREFIXES)}",
        harmless=r"^(?:\D?\d){1,11}\z",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        base=True,
        validator=lambda value: F.length(_extract_digits(value)).between(9, 15),
        layout=r"\+\d{1,3}(?:[ .-]\(?\d{1,4}\)?){2,5}",
        listed_start=rf"(?=.{{9}})\+{any_of(gazetteers.CALLING_CODES)}",
        harmless=r"^\+\d++\.\d++\z",
        cues="call cell fax mobile móvil phone t[eé]l telefon teléfono t[eé]l[eé]phone",
    ),
    PiiKind(
        "tel",
        r"(?<![0-9+])(?<![0-9][ .-])(?:(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}|0\d(?:[ .]\d\d){4})(?![0-9])",
        layout=r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d(?:[ .]\d\d){4}",
        harmless=rf"^\(?{any_of(gazetteers.TOLL_FREE_CODES)}",
        cues="call cell fax mobile móvil phone t[eé]l telefon teléfono t[eé]l[eé]phone",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])\d{3}-\d\d-\d{4}(?![0-9])",
        validator=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|0000\z"),
        cues=r"social\ssecurity ssn taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}+(?: ?\d{1,3})?+",
        validator=_is_iban,
        listed_start=any_of(gazetteers.IBAN_COUNTRIES),
        cues="account compte cuenta iban konto",
    ),
    PiiKind(
        "birthdate",
        r"(?<![0-9])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![0-9])",
        cues="birth birthday born dob geboren geburtsdatum nacid[ao] nacimiento naissance née?",
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])\d{{1,5}}+(?: {_CAPITALISED}){{2,4}}+",
        listed_end=f" {any_of(gazetteers.STREET_TYPES)}",
        cues="address deliver lives? resides? ship",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,24}}+ {_CAPITALISED}(?!\p{{L}}| \p{{Lu}}\p{{Ll}})",
        sign=None,
        listed_start=f"{any_of(gazetteers.GIVEN_NAMES)} ",
        listed_end=f" {any_of(gazetteers.FAMILY_NAMES)}",
        harmless=rf"(?U)\b{any_of(gazetteers.NAME_STOPWORDS)}\b",
        cues="dear dr frau herr madame mme monsieur mrs? ms name nombre patient regards señora? signed sincerely",
    ),
]
BASE_KINDS = [kind.name for kind in KINDS if kind.base]
