"""Validators that filter out false positives among pattern-matched identifiers."""

import ipaddress
import math
import re
from collections import Counter

# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: str) -> str:
    """Strip everything except ASCII digits from a value."""
    return re.sub("[^0-9]", "", value)


def is_card(value: str, min_digits: int = 16) -> bool:
    """Return whether a number has `min_digits` to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    if not min_digits <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether an IBAN passes the ISO 13616 mod-97 check."""
    compact = value.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_french_nir(value: str) -> bool:
    """Return whether a French social security number (NIR) has valid mod-97 check digits."""
    digits = extract_digits(value)
    return 97 - int(digits[:-2]) % 97 == int(digits[-2:])


def is_spanish_dni(value: str) -> bool:
    """Return whether a Spanish identity number (DNI) has a valid mod-23 check letter."""
    return _DNI_LETTERS[int(extract_digits(value)) % 23] == value[-1]


def is_ssn(value: str) -> bool:
    """Return whether a US Social Security number has a valid area, group and serial."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone(value: str) -> bool:
    """Return whether a value has a plausible digit count for a phone number (8 to 15)."""
    return 8 <= len(extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    """Return whether every octet is at most 255. Leading zeros are allowed."""
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Return whether a value is a valid IPv6 address with at least three explicit groups."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def looks_random(value: str) -> bool:
    """Return whether a value has letters, digits and high Shannon entropy, like a generated key."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return (
        entropy >= 2.8 and any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    )
