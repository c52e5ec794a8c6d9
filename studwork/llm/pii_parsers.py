"""Parsers that expand an anchor match to the surrounding PII value.

Each parser takes the text, the anchor's span and ``floor``, the minimum start offset of a match. It
returns a ParseResult, or None if the text does not match the expected format. No parser backtracks.
"""

from collections.abc import Callable
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

DIGITS = frozenset(digits)
LETTERS = frozenset(ascii_letters)
LOCAL_PART_CHARS = LETTERS | DIGITS | frozenset("._%+-")
DOMAIN_LABEL_CHARS = LETTERS | DIGITS | {"-"}
PHONE_CHARS = DIGITS | frozenset(" ().-")
URL_USERINFO_CHARS = LOCAL_PART_CHARS | frozenset("~!$&*,;=:")
IBAN_CHARS = frozenset(ascii_uppercase) | DIGITS
GROUP_SEPARATORS = frozenset(" -")
SPACE = frozenset(" ")

SPELLED_DOTS = (
    " [dot] ",
    " (dot) ",
    " {dot} ",
    "[dot]",
    "(dot)",
    "{dot}",
    " dot ",
    ".",
)
# Punctuation and filler words allowed between a keyword and its value, as in "account no.: 12345678".
KEYWORD_PUNCTUATION = frozenset(" \t:#=.-\"'")
KEYWORD_FILLERS = frozenset({"number", "num", "no", "nr", "is"})
ROUTING_WEIGHTS = (3, 7, 1) * 3
MAX_STREET_NAME_WORDS = 4
# Leading digits of the major card networks, and the standard digit groupings of card numbers.
CARD_NETWORK_PREFIXES = frozenset("23456")
CARD_LAYOUTS = frozenset(
    {(14,), (15,), (16,), (19,), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
)


class ParseResult(NamedTuple):
    """A span matching the expected format, and whether its value passed validation."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address: a local part, an at sign and a domain with at least two labels."""
    return _parse_email_address(text, start, end, floor, (".",))


def spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an obfuscated email address whose at sign, and optionally its dots, are spelled out."""
    start = _skip_backward(text, start, SPACE, floor)
    end = _skip_forward(text, end, SPACE)
    return _parse_email_address(text, start, end, floor, SPELLED_DOTS)


def ip_address(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a dotted-decimal IPv4 address, valid if no octet exceeds 255."""
    match_start, match_end = _skip_backward(text, start, DIGITS, floor), end - 1
    for _ in range(3):
        if (
            text[match_end : match_end + 1] != "."
            or text[match_end + 1 : match_end + 2] not in DIGITS
        ):
            return None
        match_end = _skip_forward(text, match_end + 1, DIGITS)
    octets = [octet.lstrip("0") for octet in text[match_start:match_end].split(".")]
    return ParseResult(
        match_start,
        match_end,
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def card_number(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a full run of digit groups, valid if it has 13 to 19 digits and passes the Luhn check."""
    match_end = _skip_groups(text, start, DIGITS)
    number = _extract_digits(text[start:match_end])
    return ParseResult(
        start, match_end, 13 <= len(number) <= 19 and _passes_luhn(number)
    )


def phone_number(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an international phone number from "+" to its last digit, valid with 9 to 15 digits."""
    match_end = _skip_phone(text, end)
    if match_end < end + 2:
        return None
    return ParseResult(
        start, match_end, 9 <= len(_extract_digits(text[start:match_end])) <= 15
    )


def card_among_numbers(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a card number adjacent to other numbers, using standard groupings to find its end."""
    if text[start] not in CARD_NETWORK_PREFIXES or text[start - 1 : start].isalnum():
        return None
    layout, pos = (), start
    while len(layout) < 4 and text[pos : pos + 1] in DIGITS:
        end = _skip_forward(text, pos, DIGITS)
        layout += (end - pos,)
        if layout in CARD_LAYOUTS and not text[end : end + 1].isalnum():
            return (
                ParseResult(start, end)
                if _passes_luhn(_extract_digits(text[start:end]))
                else None
            )
        pos = end + (text[end : end + 1] in GROUP_SEPARATORS)
    return None


def phone_among_numbers(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse the longest valid space-terminated international phone number in a run of numbers."""
    match_end, digit_count = None, 1
    while digit_count <= 15 and text[end : end + 1] in PHONE_CHARS:
        if digit_count >= 9 and text[end] == " ":
            match_end = end
        digit_count = digit_count + (text[end] in DIGITS)
        end = end + 1
    return match_end and ParseResult(
        start, _skip_backward(text, match_end, PHONE_CHARS - DIGITS, start)
    )


def url_login(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the username and optional password between a URL's scheme and host."""
    match_end = _skip_forward(text, end, URL_USERINFO_CHARS)
    return (
        ParseResult(end, match_end)
        if match_end > end and text.startswith("@", match_end)
        else None
    )


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a house number and a few capitalized words or ordinals before a suffix like "Street"."""
    if text[end : end + 1].isalnum():
        return None
    for num_name_words in range(MAX_STREET_NAME_WORDS + 1):
        word_start = start
        while word_start > floor and (
            text[word_start - 1].isalnum() or text[word_start - 1] in "'-"
        ):
            word_start -= 1
        word = text[word_start:start]
        letters = word.lstrip(digits)
        if num_name_words and 1 <= len(word) - len(letters) <= 6 and len(letters) <= 1:
            return ParseResult(word_start, end)
        is_ordinal = word != letters and letters in ("st", "nd", "rd", "th")
        if (
            not (word[:1].isupper() or is_ordinal)
            or word_start == floor
            or text[word_start - 1] != " "
        ):
            return None
        start = word_start - 1
    return None


def make_keyword_parser(parse_value: Callable[[str, int], ParseResult]) -> Parser:
    """Build a parser for the value that follows a keyword, such as "IBAN:" or "account no."."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        if text[start - 1 : start].isalnum() or text[end : end + 1].isalpha():
            return None
        while True:
            token_start = _skip_forward(text, end, KEYWORD_PUNCTUATION)
            end = _skip_forward(text, token_start, LETTERS)
            if text[token_start:end].lower() not in KEYWORD_FILLERS:
                break
        result = parse_value(text, token_start)
        return (
            result
            if result.valid and not text[result.end : result.end + 1].isalnum()
            else None
        )

    return parse


def local_phone(text: str, start: int) -> ParseResult:
    """Parse a phone number without a country code, valid with 7 to 15 digits."""
    end = _skip_phone(text, start)
    return ParseResult(start, end, 7 <= len(_extract_digits(text[start:end])) <= 15)


def social_security_number(text: str, start: int) -> ParseResult:
    """Parse a nine-digit SSN, valid if its area, group and serial numbers are all assignable."""
    end = _skip_groups(text, start, DIGITS, most=9)
    number = _extract_digits(text[start:end])
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    is_assignable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return ParseResult(start, end, len(number) == 9 and is_assignable)


def account_number(text: str, start: int) -> ParseResult:
    """Parse a bank account number, valid with 8 to 17 digits."""
    end = _skip_groups(text, start, DIGITS)
    return ParseResult(start, end, 8 <= len(_extract_digits(text[start:end])) <= 17)


def routing_number(text: str, start: int) -> ParseResult:
    """Parse a nine-digit ABA routing number and validate its checksum."""
    end = _skip_groups(text, start, DIGITS, most=9)
    number = _extract_digits(text[start:end])
    checksum = sum(
        weight * int(digit) for weight, digit in zip(ROUTING_WEIGHTS, number)
    )
    return ParseResult(start, end, len(number) == 9 and checksum % 10 == 0)


def iban(text: str, start: int) -> ParseResult:
    """Parse the longest run of complete groups (15 to 34 characters) passing the IBAN mod-97 check."""
    if text[start : start + 2].isalpha() and text[start + 2 : start + 4].isdigit():
        for length in range(34, 14, -1):
            end = _skip_groups(text, start, IBAN_CHARS, most=length)
            chars = [char for char in text[start:end] if char in IBAN_CHARS]
            if len(chars) == length and not text[end : end + 1].isalnum():
                if (
                    int("".join(str(int(c, 36)) for c in chars[4:] + chars[:4])) % 97
                    == 1
                ):
                    return ParseResult(start, end)
    return ParseResult(start, start, False)


def _parse_email_address(
    text: str, start: int, end: int, floor: int, separators: tuple[str, ...]
) -> ParseResult | None:
    match_end, num_labels = end, 0
    while text[end : end + 1] in DOMAIN_LABEL_CHARS:
        match_end = _skip_forward(text, end, DOMAIN_LABEL_CHARS)
        end = match_end + next(
            (len(sep) for sep in separators if text.startswith(sep, match_end)), 0
        )
        num_labels += 1
    match_start = (
        _skip_backward(text, start, LOCAL_PART_CHARS, floor)
        if num_labels > 1
        else start
    )
    return ParseResult(match_start, match_end) if match_start < start else None


def _skip_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _skip_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _skip_groups(
    text: str, pos: int, allowed: frozenset[str], most: int | None = None
) -> int:
    """Return the offset after up to ``most`` allowed characters, grouped by single spaces or hyphens."""
    end, consumed = pos, 0
    while text[pos : pos + 1] in allowed and consumed != most:
        end, consumed = pos + 1, consumed + 1
        pos = end + (text[end : end + 1] in GROUP_SEPARATORS)
    return end


def _skip_phone(text: str, pos: int) -> int:
    return _skip_backward(
        text, _skip_forward(text, pos, PHONE_CHARS), PHONE_CHARS - DIGITS, pos
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(DIGITS.__contains__, text))


def _passes_luhn(number: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
