"""Secret detection rules: prefilter triggers, regular expressions and checksum validators."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

# Alphabets used to encode tokens and keys.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Matches are leftmost and non-overlapping.

    Attributes:
        kind: Name under which matching spans are reported.
        pattern: ASCII regular expression, evaluated only where a trigger starts.
        keywords: Lowercase triggers, matched case-insensitively.
        shapes: Triggers for secrets without a keyword, where 0 matches any of `0-9a-f` and ?
            matches any other character. They match only at the start of a run of hex digits.
        is_valid: Length or checksum validator that a match must pass.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    shapes: tuple[str, ...] = ()
    is_valid: Callable[[re.Match], bool] = bool


def has_crc32_suffix(match: re.Match) -> bool:
    """Return whether the `check` group is the Base62-encoded CRC-32 of the `body` group."""
    return _decode_base_n(match["check"], _BASE62) == zlib.crc32(match["body"].encode())


def has_luhn_digit(match: re.Match) -> bool:
    """Return whether the matched digits end in a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_base58_check(match: re.Match) -> bool:
    """Return whether the match has a valid Base58Check checksum (4 bytes of double SHA-256)."""
    number = _decode_base_n(match[0], _BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _decode_base_n(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(text[::-1])
    )


# Broad, provider-independent rules.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        keywords=("password", "passwd", "secret", "token", "api_key", "apikey"),
        is_valid=lambda match: len(match[2]) >= 12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", keywords=("akia",)),
    Rule("hex", r"[0-9a-f]{16,}", shapes=("0" * 16,)),
)

_CHECKSUM_TOKEN_PATTERN = r"(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})\b"

# Published formats of tokens, card numbers and private keys.
FORMAT_RULES = (
    Rule(
        "github_token",
        r"\bgh[opsur]_" + _CHECKSUM_TOKEN_PATTERN,
        keywords=("gho_", "ghp_", "ghs_", "ghu_", "ghr_"),
        is_valid=has_crc32_suffix,
    ),
    Rule(
        "npm_token",
        r"\bnpm_" + _CHECKSUM_TOKEN_PATTERN,
        keywords=("npm_",),
        is_valid=has_crc32_suffix,
    ),
    Rule(
        "card",
        r"\b(?:[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ -]?)\d{6}\2\d{5})\b",
        shapes=("0" * 15, "0000?0000?0000?0000", "0000?000000?00000"),
        is_valid=has_luhn_digit,
    ),
    Rule(
        "wallet_key",
        r"\b[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        keywords=("xprv", "yprv", "zprv", "tprv"),
        is_valid=has_base58_check,
    ),
    Rule(
        "private_key",
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----",
        keywords=("-----begin ",),
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES
