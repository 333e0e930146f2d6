"""PII entity kinds and the labeling functions that vote on their candidate spans.

A vote is 1 for PII, -1 for not PII, and 0 to abstain. Patterns use possessive quantifiers or
lookbehind guards, so they run in linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

LABELERS = ("validity", "shape", "gazetteer", "context")


def _build_keyword_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})"


# Gazetteers: common English, French, German and Spanish names, plus place and organization keywords.
_GIVEN_NAMES = (
    "alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth"
    " emily emma françois hans isabel james jane javier jean jennifer john josé joseph juan julia"
    " jürgen klaus laura linda lucía manuel maria maría marie mary michael michel monika nathalie"
    " nicolas patricia paul peter petra pierre richard robert sabine sarah sophie stefan susan"
    " thomas ursula william wolfgang"
)
_SURNAMES = (
    "anderson becker bernard davis doe dubois dupont durand fernández fischer garcia garcía"
    " gonzález johnson jones lópez martin martínez meyer miller moreau müller pérez rodríguez"
    " sánchez schmidt schneider smith taylor wagner weber williams wilson"
)
_STREET_WORDS = (
    "ave avenida avenue blvd boulevard calle court drive lane rd road rue st street way"
)
_INSTITUTION_WORDS = (
    "airport bank city college company corp county foundation gmbh hospital hotel inc institute"
    " license ltd museum river school states university"
)
_TOP_LEVEL_DOMAINS = (
    "at au be ca ch co com de edu es eu fr gov in info io it jp mx net nl org uk us"
)
_TITLES = "dear dr frau herr madame miss monsieur mr mrs ms prof señor señora"
_NAME_CUES = f"{_TITLES} author contact customer name named patient signed"
# Context words indicating that the following number or name does not identify a person.
_NON_PII_CUES = (
    "build chapter invoice isbn model order part published ref release released section serial sku"
    " tracking version"
)
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


class EntityKind(NamedTuple):
    """Candidate pattern and labeling rules for one kind of PII.

    `needs` is a prefilter pattern that a text must match to contain any candidate. `is_valid` is a
    validation rule that is conclusive when it passes. `shape`, `known` and `unrelated` are patterns
    matched against the candidate itself, and `cues` are context words that precede it.
    """

    needs: str
    pattern: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    shape: str | None = None
    known: str | None = None
    unrelated: str | None = None


ENTITY_KINDS = {
    "email": EntityKind(
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
        r"(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email mail mailto write",
        is_valid=lambda value: lit(True),
        shape=r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}$",
        known=rf"\.{_build_keyword_pattern(_TOP_LEVEL_DOMAINS)}$",
        unrelated=f"^{_build_keyword_pattern('admin info no-reply noreply postmaster sales support')}@",
    ),
    "ip": EntityKind(
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login server",
        is_valid=_is_ip_address,
        shape=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        unrelated=r"^(?:0|127|255)\.",
    ),
    "card": EntityKind(
        needs="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9]){12,}+",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        is_valid=_is_card_number,
        shape=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        known="^(?:4|5[1-5]|3[47]|6011)",
    ),
    "phone": EntityKind(
        needs="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
        is_valid=lambda value: length(_extract_digits(value)).between(9, 15),
        shape=r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){2,6}$",
        known=r"^\+(?:1|33|34|39|41|43|44|49|52|61|81|86|91)[ (.-]",
    ),
    "local_phone": EntityKind(
        needs="[0-9]",
        pattern=r"(?=[0-9(])(?<![0-9(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
        shape=r"^(?:\([2-9]..\) ?|[2-9]..-)[2-9]..-",
    ),
    "national_id": EntityKind(
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="security social ssn taxpayer",
        shape="^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    "birth_date": EntityKind(
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})"
        "(?![0-9])",
        cues="birth birthday born dob geboren nacida nacido naissance née",
    ),
    "street": EntityKind(
        needs="[0-9]",
        pattern=rf"[0-9](?<![0-9.-].)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        cues="address adresse deliver dirección lives resides ship",
        known=_build_keyword_pattern(_STREET_WORDS),
    ),
    "name": EntityKind(
        needs=" ",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_build_keyword_pattern(_NAME_CUES)}){_CAPITALISED_WORD_PATTERN}"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        cues=_NAME_CUES,
        shape=r" \p{Lu}\. ",
        known=_build_keyword_pattern(f"{_GIVEN_NAMES} {_SURNAMES}"),
        unrelated=_build_keyword_pattern(f"{_INSTITUTION_WORDS} {_STREET_WORDS}"),
    ),
}


def compute_labeler_votes(kind: EntityKind, match: Column) -> list[Column]:
    """Return one vote column per entry in `LABELERS` for a candidate from `spans.matches`."""
    value = match["value"]

    def vote(
        text: Column, positive_pattern: str | None, negative_pattern: str | None = None
    ) -> Column:
        is_positive, is_negative = (
            text.rlike(p) if p else lit(False)
            for p in (positive_pattern, negative_pattern)
        )
        return when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def build_cue_pattern(cues: str, max_gap_words: int) -> str:
        return rf"{_build_keyword_pattern(cues)}(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+$"

    return [
        when(kind.is_valid(value), 1).otherwise(-1) if kind.is_valid else lit(0),
        vote(value, kind.shape),
        vote(value, kind.known, kind.unrelated),
        vote(
            match["before"],
            build_cue_pattern(kind.cues, 2),
            build_cue_pattern(_NON_PII_CUES, 1),
        ),
    ]
