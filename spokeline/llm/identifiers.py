"""Detect structured PII and generate format-preserving surrogates for it.

A mention is an identifier as it appears in the text. Its value is the normalized form shared by all
mentions of that identifier, such as a card number without separators or a lowercased address.
"""

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

import regex

Choice = TypeVar("Choice")

# Surrogates grow by one character per this many failed attempts, in case a format has too few unused values.
ATTEMPTS_PER_LENGTH = 8


class KeyedRandom:
    """Deterministic HMAC-based generator seeded by a secret and labels; unpredictable without the secret."""

    def __init__(self, secret: bytes, *labels: object):
        self._key = hmac.digest(secret, "\0".join(map(str, labels)).encode(), "sha256")
        self._blocks = self._entropy = 0

    def pick(self, choices: Sequence[Choice]) -> Choice:
        if self._entropy < 1 << 64:
            self._blocks += 1
            self._entropy = int.from_bytes(
                hmac.digest(self._key, str(self._blocks).encode(), "sha256")
            )
        self._entropy, index = divmod(self._entropy, len(choices))
        return choices[index]

    def look_alike(self, text: str) -> str:
        """Replace each letter and digit with a random one of the same script and case, preserving other characters."""
        return "".join(
            self.pick(_get_similar_characters(char)) if char.isalnum() else char
            for char in text
        )


@dataclass(frozen=True)
class IdentifierType:
    """Detection and surrogate generation rules for one type of identifier.

    `hint` is a cheap RE2 prefilter that matches every text containing a mention. `pattern` finds candidate
    mentions and `accepts` validates them. `draw` generates a normalized surrogate from a normalized value.
    """

    name: str
    hint: str
    pattern: regex.Pattern
    draw: Callable[[KeyedRandom, str], str]
    accepts: Callable[[str], bool] = bool
    separators: str = ""
    ignores_case: bool = True

    def value(self, mention: str) -> str:
        stripped = "".join(char for char in mention if char not in self.separators)
        return stripped.lower() if self.ignores_case else stripped

    def surrogate(self, secret: bytes, value: str, attempt: int) -> str:
        rng = KeyedRandom(secret, self.name, value, attempt)
        return self.draw(rng, value) + rng.look_alike(
            _last_alphanumeric(value) * (attempt // ATTEMPTS_PER_LENGTH)
        )

    def render(self, mention: str, surrogate: str) -> str:
        """Format a surrogate with the separators and capitalization of the original mention."""
        surrogate_chars = iter(surrogate)
        formatted = [
            old if old in self.separators else next(surrogate_chars, "")
            for old in mention
        ]
        if self.ignores_case:
            is_uppercase = mention.isupper()
            formatted = [
                new.upper() if is_uppercase or old.isupper() else new
                for old, new in zip(mention, formatted)
            ]
        return "".join([*formatted, *surrogate_chars])


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _generate_email(rng: KeyedRandom, value: str) -> str:
    prefix, dot, tld = value.rpartition(".")
    return rng.look_alike(prefix) + dot + tld


def _generate_phone(rng: KeyedRandom, value: str) -> str:
    """Generate a phone number, preserving a leading 0. The area code and exchange never start with 0 or 1."""
    trunk_prefix = "0" if value.startswith("0") else ""
    digit_choices = (
        string.digits[2:] if i in (0, 3) else string.digits
        for i in range(len(value) - len(trunk_prefix))
    )
    return trunk_prefix + "".join(map(rng.pick, digit_choices))


def _generate_card_number(rng: KeyedRandom, value: str) -> str:
    """Generate a card number with the same first digit (card network) and Luhn validity as the original."""
    body = value[0] + rng.look_alike(value[1:-1])
    return rng.pick(
        [
            body + digit
            for digit in string.digits
            if passes_luhn(body + digit) == passes_luhn(value)
        ]
    )


def _is_card_number(mention: str) -> bool:
    """Validate a card number. Any 16 digits pass regardless of checksum, since a mistyped number still exposes the real one."""
    digits = regex.sub(r"\D", "", mention)
    return len(digits) == 16 or digits[0] in "3456" and passes_luhn(digits)


def _generate_iban(rng: KeyedRandom, value: str) -> str:
    country = value[:2]
    account = rng.look_alike(value[4:])
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _generate_ssn(rng: KeyedRandom, value: str) -> str:
    return f"{rng.pick(range(1, 666)):03d}{rng.pick(range(1, 100)):02d}{rng.pick(range(1, 10_000)):04d}"


def _generate_ipv4(rng: KeyedRandom, value: str) -> str:
    octets_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(rng.pick(octets_by_length[len(octet)])) for octet in value.split(".")
    )


def _generate_hex(rng: KeyedRandom, value: str) -> str:
    alphabets = (string.digits, "abcdef", "ABCDEF")
    return "".join(
        rng.pick(next((alphabet for alphabet in alphabets if char in alphabet), char))
        for char in value
    )


def _generate_credential(rng: KeyedRandom, value: str) -> str:
    return (
        _generate_hex(rng, value)
        if set(value) <= set(string.hexdigits + "-")
        else rng.look_alike(value)
    )


def _is_ipv6(mention: str) -> bool:
    try:
        ipaddress.IPv6Address(mention)
    except ValueError:
        return False
    return len(regex.findall(r"\w+", mention)) > 2


def _last_alphanumeric(value: str) -> str:
    return next((char for char in reversed(value) if char.isalnum()), "0")


@cache
def _get_similar_characters(char: str) -> str:
    """Return nearby characters of the same script and Unicode category, excluding those whose case does not round-trip."""

    def classify(c: str) -> tuple[str, str]:
        return unicodedata.category(c), unicodedata.name(c, "").partition(" ")[0]

    nearby_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    similar_chars = (
        other
        for other in nearby_chars
        if classify(other) == classify(char) and other.swapcase().swapcase() == other
    )
    return "".join(similar_chars) or char


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_BASE64_PATTERN = r"[A-Za-z0-9+/=]"
_KEY_PREFIX_PATTERN = r"AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk_live_|sk_test_|sk-"
_SECRET_NAME_PATTERN = r"password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key"

# Earlier types take precedence when mentions overlap. Text before \K, such as a country code, is not replaced.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        regex.compile(
            r"(?<![\w.%+-])[.%+-]*+\K\w[\w.%+-]*+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24}"
        ),
        _generate_email,
    ),
    IdentifierType(
        "private_key",
        "PRIVATE KEY-----",
        regex.compile(
            rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----\s*+\K(?:{_BASE64_PATTERN}{{40,}}+\s++)*{_BASE64_PATTERN}++"
        ),
        KeyedRandom.look_alike,
        accepts=lambda mention: len(mention) >= 40,
        separators=string.whitespace,
        ignores_case=False,
    ),
    IdentifierType(
        "web_token",
        r"\.eyJ",
        regex.compile(r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ\K[\w-]{8,}+\.[\w-]{8,}+"),
        KeyedRandom.look_alike,
        ignores_case=False,
    ),
    IdentifierType(
        "credential",
        rf"{_KEY_PREFIX_PATTERN}|(?i:{_SECRET_NAME_PATTERN})|Bearer ",
        regex.compile(
            rf"\b(?:AKIA|ASIA)\K[A-Z0-9]{{16}}\b|\b(?:{_KEY_PREFIX_PATTERN}|Bearer )\K(?=[\w.-]*[0-9])[\w.-]{{19,}}\w"
            rf"""|(?i:{_SECRET_NAME_PATTERN})["']? {{0,3}}[:=] {{0,3}}"""
            r"""(?:["']\K[^\s"']{6,}(?=["'])|\K(?=[\w+/.@!#$%*-]*[0-9])\w[\w+/.@!#$%*-]{4,}\w)"""
        ),
        _generate_credential,
        accepts=lambda mention: any(map(str.isalnum, mention)),
        ignores_case=False,
    ),
    IdentifierType(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _generate_iban,
        accepts=lambda mention: iban_remainder(mention) == 1,
        separators=" ",
    ),
    IdentifierType(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        regex.compile(
            rf"(?<!\w|[0-9]\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\w|\.[0-9])"
        ),
        _generate_ipv4,
    ),
    IdentifierType(
        "ipv6",
        r":[0-9a-fA-F]{0,4}:",
        regex.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])"),
        _generate_hex,
        accepts=_is_ipv6,
    ),
    IdentifierType(
        "mac",
        r"(?:[:-][0-9a-fA-F]{2}){5}",
        regex.compile(
            r"(?<![\w-]|\b[0-9a-fA-F]{2}:)[0-9a-fA-F]{2}(?=([:-]))(?:\1[0-9a-fA-F]{2}){5}(?![:-]?\w)"
        ),
        _generate_hex,
        separators=":-",
    ),
    IdentifierType(
        "card",
        r"[0-9]{4}[ -]?[0-9]{4}",
        regex.compile(
            r"(?<![\w+]|[0-9]\.)"
            r"(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?!\w|\.[0-9])"
        ),
        _generate_card_number,
        accepts=_is_card_number,
        separators=" -",
    ),
    IdentifierType(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _generate_ssn,
        separators="-",
    ),
    IdentifierType(
        "phone",
        r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        regex.compile(
            r"(?<![\w+])(?:(?:\+1[ .-]?)?\K(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
            r"|\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})\K(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){5,11})(?!\w)"
        ),
        _generate_phone,
        separators=" ().-",
    ),
)
IDENTIFIER_TYPE_BY_NAME = {
    identifier_type.name: identifier_type for identifier_type in IDENTIFIER_TYPES
}
