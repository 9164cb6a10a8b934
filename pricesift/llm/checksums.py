"""Checksum and header validation to distinguish real credentials from false positives."""

import base64
import hashlib
import json
import string
import zlib
from functools import reduce

# Encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _number(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _number(body[-6:], BASE62)


def has_base58_check(key: str) -> bool:
    """Return whether the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    number = _number(key, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_check(key: str) -> bool:
    """Return whether a Bech32 string, including its prefix, has a valid checksum."""
    prefix, _, digits = key.lower().rpartition("1")
    codes = prefix.encode()
    remainder = 1
    for value in (
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(BECH32.index, digits),
    ):
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_token_header(token: str) -> bool:
    """Return whether the first segment of a JWT decodes to a JSON object with an ``alg`` field."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header
