"""Detect PII and secrets in text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from ipaddress import ip_address
from typing import NamedTuple

# Common given names by gender and script, used to detect person names and as surrogates for one another.
GIVEN_NAMES = {
    ("female_name", "LATIN"): (
        "alice barbara camille carmen charlotte claire claudia elizabeth emily emma hannah isabel jane jennifer"
        " jessica julia katharina laura linda lucía maria marie mary monika olivia patricia sabine sarah sophie susan"
    ).split(),
    ("male_name", "LATIN"): (
        "andrew antonio carlos charles daniel david françois george hans jacques james javier jean john josé joseph"
        " juan klaus michael miguel paul pedro peter pierre richard robert stefan thomas william wolfgang"
    ).split(),
    (
        "female_name",
        "CYRILLIC",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "male_name",
        "CYRILLIC",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
}
GIVEN_NAME_KINDS = {
    name: kind for (kind, _), names in GIVEN_NAMES.items() for name in names
}
# Honorifics and introductory phrases, keyed by the kind of given name that follows them.
_TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа госпожа".split(),
    "male_name": "Mr Herr Monsieur Señor Sr Господин господин".split(),
    "name": ["Dr", "Prof", "name is"],
}
_TITLE_KINDS = {title: kind for kind, titles in _TITLES.items() for title in titles}
_ABBREVIATED_TITLES = "Mrs Ms Mme Sra Mr Sr Dr Prof".split()
# Suffixes of Russian surnames and patronymics. They mark gender, so only the stem is replaced.
_GENDERED_ENDING = re.compile(
    r"(?<=\w\w)(?:[оеё]ва?|ина?|[сц]к(?:ий|ая)|[ое]вич|[ое]вна)$"
)

_CAPITALISED = r"[A-ZÀ-ÖØ-ÞА-ЯЁΑ-Ω][a-zß-öø-ÿа-яёά-ώ][^\W\d_]*"
_NAME_CUE = "|".join(
    [
        *(rf"{title}\." for title in _ABBREVIATED_TITLES),
        *_TITLE_KINDS,
        *map(str.title, GIVEN_NAME_KINDS),
    ]
)
_PERSON = re.compile(
    rf"\b({_NAME_CUE})((?: [A-Z]\.)? (?:[OD]')?{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}})"
)
_NAME_PART = re.compile(rf"\b{_CAPITALISED}")


class Mention(NamedTuple):
    """An entity occurrence at character span ``[start, end)``. ``value`` is normalized across formats."""

    start: int
    end: int
    kind: str
    value: str


@dataclass(frozen=True)
class Detector:
    """An entity detector. ``hint`` is a cheap prefilter regex that matches whenever ``find`` returns mentions."""

    hint: str
    find: Callable[[str], Iterable[Mention]]


def find_mentions(text: str, detectors: Iterable[Detector]) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span, then detector order."""
    candidates = [mention for detector in detectors for mention in detector.find(text)]
    non_overlapping = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_person_names(text: str) -> Iterator[Mention]:
    """Find names that follow a title or begin with a listed given name, and yield every occurrence of their parts."""
    kinds = {}
    for cue, rest in _PERSON.findall(text):
        parts = [
            part
            for part in _NAME_PART.findall(f"{cue}{rest}")
            if part not in _TITLE_KINDS
        ]
        if len(parts) > 1:
            kinds.setdefault(parts[0], _TITLE_KINDS.get(cue.rstrip("."), "name"))
        for part in parts:
            kinds.setdefault(part, "name")
    for match in _NAME_PART.finditer(text):
        if match[0] in kinds:
            kind = GIVEN_NAME_KINDS.get(match[0].lower(), kinds[match[0]])
            stem = _GENDERED_ENDING.sub("", match[0]) if kind == "name" else match[0]
            yield Mention(match.start(), match.start() + len(stem), kind, stem.lower())


def _normalize_alphanumeric(spelling: str) -> str:
    return "".join(filter(str.isalnum, spelling)).lower()


def _normalize_card_number(spelling: str) -> str | None:
    """Return the card's digits, or None if invalid. Any 16 digits are accepted, as a bad check digit may be a typo."""
    digits = _normalize_alphanumeric(spelling)
    return (
        digits
        if len(digits) == 16 or (digits[0] in "3456" and luhn_remainder(digits) == 0)
        else None
    )


def _normalize_iban(spelling: str) -> str | None:
    iban = _normalize_alphanumeric(spelling)
    return iban if iban_remainder(iban) == 1 else None


def _normalize_address(spelling: str) -> str | None:
    try:
        ip_address(spelling)
    except ValueError:
        return None
    return spelling.lower()


def _find_regex_mentions(
    kind: str, pattern: re.Pattern, value_of: Callable[[str], str | None], text: str
) -> Iterator[Mention]:
    for match in pattern.finditer(text):
        if value := value_of(match[match.lastindex]):
            yield Mention(*match.span(match.lastindex), kind, value)


def _make_regex_detector(
    kind: str,
    hint: str,
    pattern: str,
    value_of: Callable[[str], str | None] = _normalize_alphanumeric,
) -> Detector:
    """Build a regex detector. The one capture group that matches is the entity; surrounding text is not replaced."""
    return Detector(
        hint, partial(_find_regex_mentions, kind, re.compile(pattern), value_of)
    )


_SECRET_LABEL = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)[\"']? ?"
# Key and token prefixes of widely used services.
_SECRET_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|sk-|[sr]k_(?:live|test)_|eyJ|Bearer )"
# Prefixed keys are left to their own detector, so they resolve to the same entity with or without a label.
_UNPREFIXED = rf"(?!{_SECRET_PREFIX}[\w-]{{16}})"
_QUOTED_SECRET = rf"[:=] ?[\"']{_UNPREFIXED}([^\w\s\"']*\w[^\s\"']{{3,}})"
_BARE_SECRET = rf"(?:= ?|: ?(?=[^\s\d]*\d)){_UNPREFIXED}(\w[^\s\"',;&]{{4,}}\w)"
_COUNTRY_CODE = r"(?<![\w+])\+(?:\d{1,3}(?:[ .-]|(?=\())|[17]|\d\d)"
DETECTORS = (
    _make_regex_detector(
        "email", "@", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})", str.lower
    ),
    _make_regex_detector(
        "secret",
        rf"{_SECRET_LABEL}[:=]",
        rf"{_SECRET_LABEL}(?:{_QUOTED_SECRET}|{_BARE_SECRET})",
        str,
    ),
    _make_regex_detector(
        "secret",
        rf"{_SECRET_PREFIX}[\w-]{{16}}",
        rf"\b{_SECRET_PREFIX}([\w-]{{16,}}(?:\.[\w-]{{8,}})*)",
        str,
    ),
    _make_regex_detector(
        "secret",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([\w+/=\s]{16,}?)\s*-----END",
        str,
    ),
    _make_regex_detector(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4} ?[A-Z\d]{4}",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _normalize_iban,
    ),
    _make_regex_detector(
        "card",
        r"(?:\d[ -]?){13}",
        r"(?a)(?<!\d\.)\b(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})\b",
        _normalize_card_number,
    ),
    _make_regex_detector(
        "national_id", r"\d{3}-\d\d-\d{4}", r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})\b(?!-\d)"
    ),
    _make_regex_detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        r"(?a)(?<!\d\.)\b(\d{1,3}(?:\.\d{1,3}){3})\b(?!\.\d)",
        _normalize_address,
    ),
    _make_regex_detector(
        "ipv6",
        r"[\da-fA-F]{4}:[\da-fA-F]*:",
        r"(?ai)(?<![\w:])([\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})\b",
        _normalize_address,
    ),
    _make_regex_detector(
        "phone", r"\+\d", rf"(?a){_COUNTRY_CODE}(\(?\d(?:\)?[ .-]?\d){{6,9}}\d?)(?!\d)"
    ),
    _make_regex_detector(
        "phone",
        r"\d{3}[ .-]\d\d-?\d\d",
        r"(?a)(?<![\w.-])((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d\d-?\d\d)\b(?![.-]\d)",
    ),
    Detector(rf"(?:{_NAME_CUE}) \p{{Lu}}", _find_person_names),
)
