"""PII detection in a single text: contact details, account numbers, credentials and names."""

import re
from collections.abc import Iterable, Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

# Common given names by gender, in Latin, Cyrillic and Greek script. None is also a common word.
GIVEN_NAMES = {
    "female": """
        alice amanda anna barbara camille carmen charlotte chloé claudia elena elizabeth emily emma
        hannah isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria maría
        marie mary monika nathalie olivia patricia petra priya sabine sarah sophie susan ursula
        анна елена ирина мария наталья ольга светлана татьяна
        δήμητρα ελένη κατερίνα μαρία σοφία
    """.split(),
    "male": """
        ahmed andreas andrew antonio bob carlos charles daniel david diego françois george hans
        jacques james javier john josé joseph juan jürgen kevin klaus luis manuel matthew michael
        miguel nicolas pablo paul peter philippe pierre richard robert stefan thomas william
        wolfgang
        александр алексей андрей дмитрий иван михаил николай сергей
        γιάννης γιώργος δημήτρης κώστας νίκος
    """.split(),
}

# Honorifics, keyed by implied gender.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"),
    "male": ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr"),
    "": ("Dr", "Prof"),
}

# Street types, keyed by position: after the street name, before it, or joined to it as a suffix.
STREET_WORDS = {
    "after": ("Street", "Avenue", "Road", "Lane", "Boulevard", "Ave", "Rd", "Blvd"),
    "before": ("rue", "avenue", "boulevard", "calle", "avenida", "paseo"),
    "joined": ("straße", "strasse", "gasse", "allee"),
}
STREET_PARTICLES = ("de", "del", "des", "du", "la", "las", "los")

_GENDER_BY_NAME = {
    name: gender for gender, names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_GIVEN_NAME_PATTERN = "|".join(name.capitalize() for name in _GENDER_BY_NAME)
_TITLE_PATTERN = "|".join(_GENDER_BY_TITLE)
_SECRET_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
_UPPERCASE_PATTERN = "[A-ZÀ-ÖØ-ÞА-ЯЁΆ-Ϋ]"
_CAPITALIZED_WORD_PATTERN = rf"{_UPPERCASE_PATTERN}[a-zß-öø-ÿā-žа-яёά-ώ]{{1,30}}"
_HOUSE_NUMBER_PATTERN = r"[1-9][0-9]{0,3}"
_AFTER, _BEFORE, _JOINED = ("|".join(words) for words in STREET_WORDS.values())
_ROMANCE_STREET_PATTERN = rf"(?i:{_BEFORE})(?: (?:{'|'.join(STREET_PARTICLES)})){{0,2}}(?: {_CAPITALIZED_WORD_PATTERN}){{1,3}}"

# Each pattern has a group named after its entity kind. At a given position, the first match wins.
_STRUCTURED_PATTERNS = (
    r"(?<![\w.%+-])(?P<email>[\w.%+-]{1,128}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
    rf"""{_SECRET_KEYWORD_PATTERN}["']? *[:=] *["']?"""
    r"(?P<password>[A-Za-z0-9+/_.=-]{7,}[A-Za-z0-9+/_=-])(?![\w.]{0,128}@)",
    r"(?P<access_key>AKIA[A-Z0-9]{12,})",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    rf"(?<![\w:-])(?P<mac>{_HEX_DIGIT_PATTERN}{{2}}(?:(?::{_HEX_DIGIT_PATTERN}{{2}}){{5}}|(?:-{_HEX_DIGIT_PATTERN}{{2}}){{5}}))(?![:-]?\w)",
    rf"(?<![\w:])(?P<ipv6>[23fF]{_HEX_DIGIT_PATTERN}{{3}}(?:::?{_HEX_DIGIT_PATTERN}{{1,4}}){{2,7}})(?![.:]?\w)",
    rf"(?<!\w)(?<!\d\.)(?P<ip>{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})(?!\w|\.\d)",
    r"(?<!\w)(?<!\d\.)(?P<card>\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    r"(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])",
    r"(?<![\w+])(?P<phone>(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11})(?!\w)",
    rf"(?<![\w.,-])(?P<address>{_HOUSE_NUMBER_PATTERN},? (?:(?:{_CAPITALIZED_WORD_PATTERN} ){{1,3}}(?:{_AFTER})"
    rf"|{_ROMANCE_STREET_PATTERN})|(?:{_CAPITALIZED_WORD_PATTERN}(?:{_JOINED})|{_ROMANCE_STREET_PATTERN},?) {_HOUSE_NUMBER_PATTERN})"
    r"(?![.,-]?[\w@])",
)
_STRUCTURED_RE = re.compile("|".join(_STRUCTURED_PATTERNS))

_FAMILY_NAME_PATTERN = (
    rf"(?:O'|Mc|Mac)?{_CAPITALIZED_WORD_PATTERN}(?:-{_CAPITALIZED_WORD_PATTERN})?"
)
_INITIALS_PATTERN = rf"(?:{_UPPERCASE_PATTERN}\. ){{0,2}}"
_PERSON_RE = re.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN})\.? (?:(?:{_TITLE_PATTERN})\.? ){{0,2}}"
    rf"|(?=(?:{_GIVEN_NAME_PATTERN}) {_INITIALS_PATTERN}{_FAMILY_NAME_PATTERN}\b))"
    rf"(?:(?P<given>{_CAPITALIZED_WORD_PATTERN}) (?:(?P<middle>{_GIVEN_NAME_PATTERN}) )?)?{_INITIALS_PATTERN}(?P<family>{_FAMILY_NAME_PATTERN})\b"
)
_NAME_RE = re.compile(
    rf"\b(?:{_FAMILY_NAME_PATTERN}|(?:O')?{_UPPERCASE_PATTERN}{{2,32}}(?:-{_UPPERCASE_PATTERN}{{2,32}})?)\b"
)

# Prefilter for lines that may contain a first mention. Uses RE2 syntax, as RE2 scans whole batches.
PII_PREFILTER_PATTERN = rf"[\p{{Nd}}@]|[:-]{_HEX_DIGIT_PATTERN}+[:-]|AKIA|{_SECRET_KEYWORD_PATTERN}|(?:{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN})\.? \p{{Lu}}"


class Entity(NamedTuple):
    """A PII entity in canonical form. ``gender`` is only set for names."""

    kind: str
    gender: str
    value: str


class Mention(NamedTuple):
    """An occurrence of an entity. Offsets are in code points and ``end`` is exclusive."""

    start: int
    end: int
    entity: Entity


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping PII mentions in text order.

    A person is detected from a title and a name, or a known given name and a family name; initials
    are skipped. Standalone and uppercase occurrences of those names are then matched throughout
    the text. An address is a house number with a street.
    """
    mentions = [*_find_structured_mentions(text), *_find_name_mentions(text)]
    return list(
        _drop_overlaps(
            sorted(mentions, key=lambda mention: (mention.start, -mention.end))
        )
    )


def normalize_alphanumeric(text: str) -> str:
    """Keep only letters and digits, lowercase them, and convert digits of any script to 0-9."""
    chars = (
        str(int(char)) if char.isdecimal() else char for char in text if char.isalnum()
    )
    return "".join(chars).lower()


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for match in _STRUCTURED_RE.finditer(text):
        kind = match.lastgroup
        start, end = match.span(kind)
        if kind == "phone" and (
            country := re.match(r"\+(?:\d{1,3}(?!\d)|[17]|\d\d)", match[kind])
        ):
            # Skip the country code: it reveals little, and the number often appears without it.
            start += country.end()
        if value := _canonicalize(kind, text[start:end]):
            yield Mention(start, end, Entity(kind, "", value))


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it fails validation."""
    match kind:
        case "password" | "access_key":
            return raw_value
        case "email":
            return raw_value.lower()
        case "address":
            return raw_value.lower().replace(",", "")
        case "ip":
            return ".".join(str(int(octet)) for octet in raw_value.split("."))
        case "ipv6":
            try:
                return IPv6Address(raw_value).compressed
            except AddressValueError:
                return None
        case "iban" if iban_remainder(normalize_alphanumeric(raw_value)) != 1:
            return None
        case _:
            return normalize_alphanumeric(raw_value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    entities: dict[str, Entity] = {}
    for person in _PERSON_RE.finditer(text):
        title_gender = _GENDER_BY_TITLE.get(person["title"], "")
        for name in filter(None, person.group("given", "middle")):
            gender = _GENDER_BY_NAME.get(name.lower(), title_gender)
            entities.setdefault(name, Entity("given_name", gender, name.lower()))
        entities.setdefault(
            person["family"], Entity("family_name", "", person["family"].lower())
        )
    entities |= {name.upper(): entity for name, entity in entities.items()}
    for match in _NAME_RE.finditer(text) if entities else ():
        if match[0] in entities:
            yield Mention(*match.span(), entities[match[0]])


def _drop_overlaps(mentions: Iterable[Mention]) -> Iterator[Mention]:
    last_end = 0
    for mention in mentions:
        if mention.start >= last_end:
            last_end = mention.end
            yield mention
