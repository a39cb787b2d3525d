"""Generate keyed PII surrogates that preserve entity type, gender, script and format."""

from __future__ import annotations

import hashlib
import hmac
import unicodedata
from collections.abc import Sequence
from itertools import count
from string import digits

from tillhouse.llm.pii_entities import (
    GIVEN_NAMES,
    GIVEN_NAME_KINDS,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions, treat the format's value space as exhausted and add one character per retry.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

# Digits, then Latin, Cyrillic and Greek vowels and consonants. Characters are substituted within their group.
_CHARACTER_GROUPS = (
    digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
_CHARACTER_TO_GROUP = {
    character: group for group in _CHARACTER_GROUPS for character in group
}
_HEX_DIGITS = digits + "abcdef"
# Suffixes for generated given names, by gender and script.
_GENDER_ENDINGS = {
    ("female_name", "LATIN"): "a",
    ("male_name", "LATIN"): "o",
    ("female_name", "CYRILLIC"): "а",
    ("male_name", "CYRILLIC"): "н",
    ("female_name", "GREEK"): "α",
    ("male_name", "GREEK"): "ς",
}


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a surrogate that cannot be reversed without the key. Increment ``attempt`` to retry after a collision."""
    if GIVEN_NAME_KINDS.get(value) == kind:
        return _permute_given_name(key, kind, value)
    rng = _KeyedRandom(key, kind, value, str(attempt))
    pad_length = max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    match kind:
        case "email":
            address, _, tld = value.rpartition(".")
            return f"{rng.like(address + 'n' * pad_length)}.{tld}"
        case "card":
            payload = value[0] + rng.like(value[1:-1] + "0" * pad_length)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            country = value[:2]
            account = rng.like(value[4:] + "0" * pad_length)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            octets = (
                rng.choice(_octet_range(len(octet))) for octet in value.split(".")
            )
            return ".".join(map(str, octets)) + rng.like("0" * pad_length)
        case "phone" | "national_id":
            return rng.choice("2345678") + rng.like(value[1:] + "0" * pad_length)
        case "ipv6" | "secret":
            return rng.like_code(value.lower() + "0" * pad_length)
    return _generate_name(rng, kind, value + value[-1] * pad_length)


def apply_original_format(mention: str, kind: str, surrogate_value: str) -> str:
    """Format a surrogate to match the case, spacing and punctuation of the original mention."""
    if kind.endswith("name"):
        return surrogate_value.capitalize()
    characters = filter(str.isalnum, surrogate_value)

    def replace_character(original: str) -> str:
        if not original.isalnum():
            return original
        character = next(characters, "")
        return character.upper() if original.isupper() else character

    return "".join(map(replace_character, mention)) + "".join(characters)


def _permute_given_name(key: bytes, kind: str, name: str) -> str:
    """Return the next name in a keyed cyclic permutation, so names never collide or map to themselves."""
    cycle = sorted(
        GIVEN_NAMES[kind, _get_unicode_script(name[0])],
        key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256"),
    )
    return cycle[(cycle.index(name) + 1) % len(cycle)]


def _generate_name(rng: _KeyedRandom, kind: str, template: str) -> str:
    suffix = _GENDER_ENDINGS.get((kind, _get_unicode_script(template[0])), "")
    candidates = (
        rng.like(template[: len(template) - len(suffix)]) + suffix for _ in count()
    )
    return next(name for name in candidates if name not in GIVEN_NAME_KINDS)


def _octet_range(num_digits: int) -> range:
    return range(10 ** (num_digits - 1), min(10**num_digits, 224))


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


class _KeyedRandom:
    """A deterministic pseudorandom generator seeded only by the key and subject."""

    def __init__(self, key: bytes, *subject: str) -> None:
        self._seed = hmac.digest(key, "\0".join(subject).encode(), "sha256")
        self._counter = count()

    def choice[T](self, options: Sequence[T]) -> T:
        digest = hashlib.blake2b(
            next(self._counter).to_bytes(8), key=self._seed, digest_size=8
        ).digest()
        return options[int.from_bytes(digest) % len(options)]

    def like(self, text: str) -> str:
        """Replace each letter and digit in lowercase text with a random character from the same group."""
        return "".join(
            (
                self.choice(_get_replacement_characters(character))
                if character.isalnum()
                else character
            )
            for character in text
        )

    def like_code(self, code: str) -> str:
        """Replace characters as in :meth:`like`, but keep hexadecimal input hexadecimal."""
        if set(filter(str.isalnum, code)) - set(_HEX_DIGITS):
            return self.like(code)
        return "".join(
            self.choice("abcdef") if character.isalpha() else self.like(character)
            for character in code
        )


def _get_replacement_characters(character: str) -> Sequence[str]:
    """Return the character's group, falling back to nearby code points with the same Unicode category and script."""
    if group := _CHARACTER_TO_GROUP.get(unicodedata.normalize("NFD", character)[0]):
        return group
    char_class = unicodedata.category(character), _get_unicode_script(character)
    block_start = ord(character) & ~127
    return [
        char
        for char in map(chr, range(block_start, block_start + 128))
        if (unicodedata.category(char), _get_unicode_script(char)) == char_class
    ]
