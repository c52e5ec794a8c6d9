"""Masking of e-mail addresses, API tokens and card numbers in free text."""

import re

from pyspark.sql import Column

# Placeholders for passwords and for all other secrets.
PASSWORD_MASK = "***"
SECRET_MASK = "[REDACTED]"

_TOKEN_PATTERN = r"(?:tok|key)_[A-Za-z0-9]{16,}"
_CARD_NUMBER_PATTERN = "[ -]?".join(["[0-9]{4}"] * 4)
# The domain is optional so that candidates that are not addresses are still consumed. This finds
# the same addresses, but keeps the search linear on long character runs such as inline images.
_EMAIL_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})?"
)
_OTHER_SECRET_PATTERNS = (
    re.compile(_TOKEN_PATTERN),
    re.compile(rf"(?<![0-9]){_CARD_NUMBER_PATTERN}(?![0-9])"),
)


def mask_secrets(text: str) -> str:
    """Mask e-mail addresses, tokens and card numbers, in that order. Other text is unchanged."""
    if "@" in text:
        text = _EMAIL_CANDIDATE_PATTERN.sub(
            lambda match: SECRET_MASK if match[1] else match[0], text
        )
    for pattern in _OTHER_SECRET_PATTERNS:
        text = pattern.sub(SECRET_MASK, text)
    return text


def may_contain_secret(json: Column) -> Column:
    """Cheaply check whether JSON may contain a string that ``mask_secrets`` would change.

    False positives are possible, but false negatives are not.
    """
    has_token = json.contains("_") & json.rlike(_TOKEN_PATTERN)
    return (
        json.contains("@")
        | json.contains("\\u00")
        | has_token
        | json.rlike(_CARD_NUMBER_PATTERN)
    )
