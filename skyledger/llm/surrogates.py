"""Keyed surrogate values that preserve an entity's kind, gender, script and format."""

import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from ipaddress import IPv6Address
from itertools import count, cycle, islice

from skyledger.llm.entities import (
    GIVEN_NAMES,
    STREET_PARTICLES,
    STREET_WORDS,
    Entity,
    iban_remainder,
    normalize_alphanumeric,
)

# After this many attempts, same-length values are nearly exhausted, so surrogates get longer.
SAME_LENGTH_ATTEMPTS = 16

# Per script: consonants, vowels, and the suffixes of female and male given names.
_SCRIPTS = {
    "LATIN": ("bdfgklmnprstvz", "aeiou", {"female": "a", "male": "o"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {"female": "а", "male": "ий"}),
    "GREEK": ("βγδζκλμνπρτφ", "αεηιο", {"female": "α", "male": "ος"}),
}
# Family name suffixes that indicate gender.
_GENDERED_SUFFIX_RE = re.compile("(?:[ое]ва?|ина?|ский|ская|[οαηά]ς|ου)$")
_NUMERIC_KINDS = ("iban", "card", "ssn", "phone", "mac")
_GENERIC_STREET_WORDS = {
    *map(str.lower, STREET_WORDS["after"]),
    *STREET_WORDS["before"],
    *STREET_PARTICLES,
}


class _KeyedRandom:
    """Deterministic HMAC-based random generator whose output is reproducible only with ``key``."""

    def __init__(self, key: bytes, *subject: object):
        self._key = key
        self._subject = subject
        self._counter = count()

    def pick(self, options: Sequence):
        message = repr((*self._subject, next(self._counter))).encode()
        return options[
            int.from_bytes(hmac.digest(self._key, message, "sha256")) % len(options)
        ]

    def number(self, digits: int, base: int = 10) -> int:
        return self.pick(range(base ** (digits - 1), base**digits))

    def like(self, pattern: str) -> str:
        """Randomize the digits and letters of ``pattern``, keeping letter script and case."""
        return "".join(self.pick(_replacement_alphabet(char)) for char in pattern)


def surrogate(key: bytes, entity: Entity, attempt: int = 0) -> str:
    """Generate a surrogate for ``entity.value``. Increment ``attempt`` to retry on a collision."""
    rng = _KeyedRandom(key, *entity, attempt)
    extra_length = max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS)
    value = entity.value + "0" * extra_length
    match entity.kind:
        case "given_name" | "family_name":
            listed_name = _pick_listed_name(key, entity) if attempt == 0 else None
            return listed_name or _generate_synthetic_name(rng, entity, extra_length)
        case "email":
            address, _, tld = entity.value.rpartition(".")
            return f"{rng.like('a' * extra_length + address)}.{tld}"
        case "ip" | "ipv6" if extra_length:
            return "2001:db8:" + ":".join(f"{rng.number(4, 16):x}" for _ in range(6))
        case "ipv6":
            # Keep the first group, which only identifies the address type.
            return re.sub(
                r"(?<=:)[^0:]\w*", lambda m: f"{rng.number(len(m[0]), 16):x}", value
            )
        case "mac":
            return "".join(f"{rng.pick(range(16)):x}" for _ in value)
        case "address":
            return " ".join(
                _replace_address_word(rng, word, extra_length)
                for word in entity.value.split()
            )
        case "ip":
            return ".".join(
                str(rng.pick(range(1, end))) for end in (224, 256, 256, 255)
            )
        case "card":
            number = value[0] + rng.like(value[1:-1])
            return number + str(
                (luhn_remainder(entity.value) - luhn_remainder(number + "0")) % 10
            )
        case "iban":
            country, account = value[:2], rng.like(value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        case "access_key":
            return value[:4] + rng.like(value[4:])
        case _:
            return rng.like(value)


def format_like_original(kind: str, replacement: str, original: str) -> str:
    """Format ``replacement`` with the separators, digit script and case of ``original``."""
    if kind in _NUMERIC_KINDS:
        chars = iter(replacement if original.islower() else replacement.upper())
        formatted = (
            (
                _match_digit_script(next(chars), old)
                if normalize_alphanumeric(old)
                else old
            )
            for old in original
        )
        return "".join(formatted) + "".join(chars)
    if kind in ("password", "access_key"):
        return replacement
    if kind == "address":
        words = iter(replacement.split())
        return re.sub("[^ ,]+", lambda m: _match_case(m[0], next(words)), original)
    if kind == "ipv6" and original.lower() == IPv6Address(original).exploded:
        replacement = IPv6Address(replacement).exploded
    if kind.endswith("_name"):
        return _match_case(original, replacement)
    return replacement.upper() if original.isupper() else replacement


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(digit, 10)) for digit in doubled) % 10


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _replacement_alphabet(char: str) -> str:
    """Return the characters that may replace ``char``.

    Scripts missing from ``_SCRIPTS`` fall back to letters in the same 128-code-point block.
    """
    if not char.isalpha():
        return string.digits if char.isdecimal() else char
    if _unicode_script(char) in _SCRIPTS:
        consonants, vowels, _ = _SCRIPTS[_unicode_script(char)]
        letters = vowels if char.lower() in vowels else consonants
        return letters.upper() if char.isupper() else letters
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        x for x in block if unicodedata.category(x) == unicodedata.category(char)
    )


def _match_digit_script(new: str, old: str) -> str:
    return (
        chr(ord(old) - int(old) + int(new))
        if new.isdecimal() and old.isdecimal()
        else new
    )


def _match_case(old: str, new: str) -> str:
    if old.isupper():
        return new.upper()
    return new.title() if old[0].isupper() else new


def _replace_address_word(rng: _KeyedRandom, word: str, extra_length: int) -> str:
    """Replace a house number or street name, keeping generic terms such as "street"."""
    if word in _GENERIC_STREET_WORDS:
        return word
    if word.isdecimal():
        return str(rng.number(len(word) + min(extra_length, 9)))
    suffix = next(filter(word.endswith, STREET_WORDS["joined"]), "")
    street = Entity("street", "", word.removesuffix(suffix) or word)
    return _generate_synthetic_name(rng, street, extra_length) + suffix


def _pick_listed_name(key: bytes, entity: Entity) -> str | None:
    """Map a name to another in ``GIVEN_NAMES`` of the same gender and script, or None if unlisted.

    The mapping is a cyclic permutation determined by ``key``.
    """
    script = _unicode_script(entity.value[0])
    candidates = [
        name
        for name in GIVEN_NAMES.get(entity.gender, ())
        if _unicode_script(name[0]) == script
    ]
    if entity.value not in candidates:
        return None
    candidates.sort(key=lambda name: hmac.digest(key, name.encode(), "sha256"))
    return candidates[candidates.index(entity.value) - 1]


def _generate_synthetic_name(
    rng: _KeyedRandom, entity: Entity, extra_length: int
) -> str:
    """Generate a pronounceable name of similar length, matching part count and gendered suffix."""
    consonants, vowels, suffixes = _SCRIPTS.get(
        _unicode_script(entity.value[0]), _SCRIPTS["LATIN"]
    )

    def generate_part(part: str) -> str:
        suffix_match = _GENDERED_SUFFIX_RE.search(part)
        suffix = suffixes.get(entity.gender) or (
            suffix_match[0] if suffix_match else ""
        )
        length = (max(len(part) - len(suffix), 5) + extra_length) | 1
        return (
            "".join(map(rng.pick, islice(cycle((consonants, vowels)), length))) + suffix
        )

    return "-".join(map(generate_part, entity.value.split("-")))
