"""PII type definitions: candidate patterns and the labelers that vote on their matches.

Candidate patterns use possessive quantifiers and lookbehinds. These do not change what matches, but keep
Java's regex engine linear-time and prevent stack overflows on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from groundswell.llm.spans import let

# Gazetteers: common given names, street types, organisation and place terms, top-level domains,
# role-based mailboxes, card issuer prefixes, calling codes, and countries that use IBANs.
GIVEN_NAMES = """Ahmed Alice Ana Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco George Hans Helen Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lucas Lucía Luis Maria María Marie Mark Mary
    Matthew Michael Miguel Mohammed Monika Nicolas Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"""
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Terrace Way"
)
NON_PERSON_TERMS = """Agreement Bank City College Commons Company Corporation County Foundation General Inc Institute
    Kingdom License Ltd Public Republic School States United University Version"""
TOP_LEVEL_DOMAINS = "at au be br ca ch cn com de edu es eu fr gov in info io it jp mx net nl org pl ru se uk us"
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply office postmaster sales support webmaster"
CARD_PREFIXES = "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = (
    "1 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 7 81 82 86 90 91"
)
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"

# Cue words indicating that the following number is a non-personal identifier.
OTHER_NUMBER_CUES = "build doi invoice isbn item order part ref release section serial sku ticket tracking version"
PHONE_CUES = (
    "call cell fax mobile móvil phone portable tel telefon teléfono telephone téléphone"
)


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes for or against a candidate when ``test`` is true, and abstains otherwise."""

    name: str
    votes_for: bool
    test: Callable[[Column], Column]


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Attributes:
        name: the type name reported in spans.
        pattern: the regex that generates candidates.
        labelers: the labelers that vote on each candidate.
        needs: a cheap prefilter regex that matches every text containing a candidate.
        certain: a predicate marking base findings, which are reported regardless of the classifier score.
    """

    name: str
    pattern: str
    labelers: tuple[Labeler, ...]
    needs: str = "[0-9]"
    certain: Callable[[Column], Column] | None = None


def regex_predicate(pattern: str) -> Callable[[Column], Column]:
    """Build a predicate that checks whether the matched text contains ``pattern``."""
    return lambda match: match["value"].rlike(pattern)


def regex(name: str, pattern: str, votes_for: bool = True) -> Labeler:
    """Build a labeler that votes when the matched text contains ``pattern``."""
    return Labeler(f"regex:{name}", votes_for, regex_predicate(pattern))


def make_validation_labelers(
    is_valid: Callable[[Column], Column],
) -> tuple[Labeler, Labeler]:
    """Build two labelers: one votes for matches that pass format validation, the other against those that fail."""
    return Labeler("regex:valid", True, is_valid), Labeler(
        "regex:invalid", False, lambda match: ~is_valid(match)
    )


def gazetteer(
    name: str, template: str, entries: str, votes_for: bool = True
) -> Labeler:
    """Build a labeler that matches any of ``entries`` at the ``{}`` placeholder in a regex template."""
    return Labeler(
        f"gazetteer:{name}",
        votes_for,
        regex_predicate(template.replace("{}", _regex_alternation(entries))),
    )


def context(cues: str, votes_for: bool = True, gap: str = r"\b.{0,20}") -> Labeler:
    """Build a labeler that votes when a cue word appears shortly before the match."""
    pattern = rf"(?iuU)\b{_regex_alternation(cues)}{gap}\z"
    name = "context:cue" if votes_for else "context:other"
    return Labeler(name, votes_for, lambda match: match["before"].rlike(pattern))


def is_card(match: Column) -> Column:
    """Check whether a match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    def is_valid(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(14, 19), total % 10 == 0).otherwise(False)

    return let(_extract_digits(match), is_valid)


def is_phone(match: Column) -> Column:
    """Check whether a match has 10 to 15 digits."""
    return length(_extract_digits(match)).between(10, 15)


def is_iban(match: Column) -> Column:
    """Check whether a match has a valid IBAN mod-97 checksum, with letters mapped to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match["value"], lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match["value"], "[^0-9]+", "")


def _regex_alternation(entries: str) -> str:
    return f"(?:{'|'.join(entries.split())})"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
is_ip = regex_predicate(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$")
_OTHER_NUMBER_LABELER = context(OTHER_NUMBER_CUES, votes_for=False)

BASE_PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        (
            *make_validation_labelers(
                regex_predicate(r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$")
            ),
            gazetteer("domain", r"(?i)\.{}$", TOP_LEVEL_DOMAINS),
            gazetteer("role", "(?i)^{}@", ROLE_MAILBOXES, votes_for=False),
            context("contact correo courriel e-mail email mail mailto reach write"),
        ),
        needs="@",
        certain=lambda match: lit(True),
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        (
            *make_validation_labelers(is_ip),
            gazetteer(
                "reserved", r"^{}\.", r"0 10 127 169\.254 192\.168 255", votes_for=False
            ),
            context("address client host ip login server"),
            _OTHER_NUMBER_LABELER,
        ),
        certain=is_ip,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        (
            *make_validation_labelers(is_card),
            gazetteer("issuer", "^(?=.{14,23}$){}", CARD_PREFIXES),
            context(
                "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
            ),
            _OTHER_NUMBER_LABELER,
        ),
        certain=is_card,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        (
            *make_validation_labelers(is_phone),
            gazetteer("country", r"^\+{}[ (-]", CALLING_CODES),
            context(PHONE_CUES),
            _OTHER_NUMBER_LABELER,
        ),
        certain=is_phone,
    ),
)

PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType(
        "tel",
        r"(?=[(0-9])(?<![\w+.)-])(?<![0-9)] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        (
            regex("layout", r"^(?:\([0-9]+\)|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1)"),
            gazetteer(
                "toll-free", r"^\(?{}\b", "800 833 844 855 866 877 888", votes_for=False
            ),
            context(PHONE_CUES),
            _OTHER_NUMBER_LABELER,
        ),
    ),
    PiiType(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        (
            *make_validation_labelers(
                regex_predicate("^(?!000|666|9)...-(?!00)..-(?!0000)")
            ),
            context("security ssn taxpayer"),
            _OTHER_NUMBER_LABELER,
        ),
    ),
    PiiType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        (
            *make_validation_labelers(is_iban),
            gazetteer("country", "^{}", IBAN_COUNTRIES),
            context("account compte cuenta iban konto"),
        ),
    ),
    PiiType(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        (
            gazetteer("street", r" \p{L}+ {}\b", STREET_TYPES),
            gazetteer("organisation", r"\b{}\b", NON_PERSON_TERMS, votes_for=False),
            context("address adresse deliver dirección lives moved resides ship"),
            _OTHER_NUMBER_LABELER,
        ),
    ),
    PiiType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Hello)(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}(?!\p{L})",
        (
            regex("initial", r" \p{Lu}\. "),
            regex("stutter", r"^(\p{L}+) \1\b", votes_for=False),
            gazetteer("given", "(?:^| ){} ", GIVEN_NAMES),
            gazetteer(
                "organisation",
                r"\b{}\b",
                f"{NON_PERSON_TERMS} {STREET_TYPES}",
                votes_for=False,
            ),
            context(
                r"dear dr frau hello herr madame monsieur mr mrs ms name name\sis señor señora",
                gap=r"[.:,]? ",
            ),
        ),
        needs=r"\p{Lu}",
    ),
)

FEATURES: dict[str, Callable[[Column], Column]] = {
    "opens a sentence": lambda match: match["before"].rlike(r"(?:^|\n|[.!?] )\z"),
    "follows a colon": lambda match: match["before"].rlike(r": ?\z"),
    "is part of a longer token": lambda match: match["before"].rlike(r"[\w/=]\z")
    | match["after"].rlike(r"^[\w/=]"),
    "is long": lambda match: length(match["value"]) > 32,
}
"""Classifier features computed for every candidate, in addition to the labeler votes."""
