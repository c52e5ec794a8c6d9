"""Parsing and editing of JSON text of any size and depth inside a Spark task.

Spark's parser fails on deep nesting and long strings, and rewrites numbers and escapes. Edits
here replace spans of the original text, so everything else is preserved verbatim.
"""

import json
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
# Matches a JSON string, capturing the trailing colon if it is an object key.
_STRING_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"([ \t\n\r]*:)?')
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")


class JsonEntry(NamedTuple):
    """An array element or object member, with the offsets of its value in the source text."""

    name: str | None
    value: Any
    start: int
    end: int


class Reader:
    """Strict JSON parser that raises ``ValueError`` on malformed input."""

    def __init__(self):
        self._decode = json.JSONDecoder(parse_constant=_reject_constant).raw_decode
        self._decode_scalar = json.JSONDecoder(
            parse_constant=_reject_constant, parse_int=_parse_number
        ).raw_decode

    def __reduce__(self):
        """Create a new instance on unpickling, because the decoders cannot be pickled."""
        return type(self), ()

    def entries(self, text: str, brackets: str) -> Iterator[JsonEntry]:
        """Yield the entries of a single top-level array (``"[]"``) or object (``"{}"``)."""
        has_next, name, pos = self._advance(
            text, _consume_token(brackets[0], text, 0), brackets[1], first=True
        )
        while has_next:
            try:
                value, end = self._decode(text, pos)
            except (RecursionError, ValueError):
                value, end = self._decode_without_recursion(text, pos)
            yield JsonEntry(name, value, pos, end)
            has_next, name, pos = self._advance(text, end, brackets[1], first=False)
        if _WHITESPACE_PATTERN.match(text, pos).end() < len(text):
            raise ValueError(f"Text after the value, at {pos}")

    def members(self, text: str) -> dict[str, Any]:
        """Parse a JSON object into a dict, keeping the last value for duplicate keys."""
        return {entry.name: entry.value for entry in self.entries(text, "{}")}

    def edit_member(
        self, text: str, name: str, transform: Callable[[str, Any], str]
    ) -> str:
        """Replace the JSON of each member called ``name`` with ``transform(raw_json, value)``."""
        parts, last_end = [], 0
        for member_name, value, start, end in self.entries(text, "{}"):
            if member_name == name:
                parts += [text[last_end:start], transform(text[start:end], value)]
                last_end = end
        return "".join([*parts, text[last_end:]])

    def _advance(
        self, text: str, pos: int, closing_bracket: str, first: bool
    ) -> tuple[bool, str | None, int]:
        """Advance to the next entry and return ``(has_next, name, pos)``.

        ``pos`` is the start of the entry's value, or the end of the container if no entries remain.
        """
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        if text.startswith(closing_bracket, pos):
            return False, None, pos + 1
        pos = pos if first else _consume_token(",", text, pos)
        if closing_bracket == "]":
            return True, None, pos
        _consume_token('"', text, pos)
        name, pos = self._decode(text, pos)
        return True, name, _consume_token(":", text, pos)

    def _decode_without_recursion(self, text: str, pos: int) -> tuple[Any, int]:
        root: list = []
        stack, name = [root], None
        while True:
            is_new_container = text.startswith(("[", "{"), pos)
            if is_new_container:
                value = [] if text[pos] == "[" else {}
                pos = pos + 1
            else:
                value, pos = self._decode_scalar(text, pos)
            if name is None:
                stack[-1].append(value)
            else:
                stack[-1][name] = value
            if is_new_container:
                stack.append(value)
            while stack[-1] is not root:
                closing_bracket = "}" if isinstance(stack[-1], dict) else "]"
                has_next, name, pos = self._advance(
                    text, pos, closing_bracket, first=is_new_container
                )
                if has_next:
                    break
                stack.pop()
                is_new_container = False
            else:
                return root[0], pos


def transform_string_values(text: str, transform: Callable[[str], str]) -> str:
    """Apply ``transform`` to each decoded string value in a JSON text, leaving keys unchanged."""

    def replace_match(match: re.Match) -> str:
        if match[1]:
            return match[0]
        original = json.loads(match[0]) if "\\" in match[0] else match[0][1:-1]
        transformed = transform(original)
        return match[0] if transformed == original else json.dumps(transformed)

    return _STRING_PATTERN.sub(replace_match, text)


def write(value: Any) -> str:
    """Serialize a value of any nesting depth as compact JSON."""
    parts, stack = [], [("", value, "")]
    while stack:
        prefix, value, suffix = stack.pop()
        if isinstance(value, dict | list) and value:
            is_object = isinstance(value, dict)
            key_prefixes = (
                [f"{json.dumps(name)}:" for name in value]
                if is_object
                else [""] * len(value)
            )
            children = list(
                zip(
                    key_prefixes,
                    value.values() if is_object else value,
                    "," * len(value),
                )
            )
            children[-1] = (*children[-1][:2], "]}"[is_object] + suffix)
            parts.append(prefix + "[{"[is_object])
            stack += reversed(children)
        elif isinstance(value, float):
            parts += [prefix, json.dumps(value).replace("Infinity", "1e999"), suffix]
        else:
            parts += [prefix, json.dumps(value), suffix]
    return "".join(parts)


def as_object(value: Any) -> dict:
    """Return the value if it is a JSON object, otherwise an empty dict."""
    return value if isinstance(value, dict) else {}


def as_integer(value: Any, bits: int = 64) -> int | None:
    """Return the value if it is a signed integer that fits in ``bits`` bits, otherwise None.

    Values such as ``"7"``, ``7.5`` and ``true`` are not coerced.
    """
    return (
        value
        if type(value) is int and -(1 << bits - 1) <= value < 1 << bits - 1
        else None
    )


def as_text(value: Any) -> str | None:
    """Convert a value to text that is valid in a string column, passing None through.

    Lone surrogates in strings are replaced with U+FFFD. Other values are serialized as JSON.
    """
    if isinstance(value, str):
        return value if value.isascii() else _SURROGATE_PATTERN.sub("\ufffd", value)
    return None if value is None else write(value)


def _consume_token(expected: str, text: str, pos: int) -> int:
    pos = _WHITESPACE_PATTERN.match(text, pos).end()
    if not text.startswith(expected, pos):
        raise ValueError(f"Expected {expected} at {pos}")
    return _WHITESPACE_PATTERN.match(text, pos + 1).end()


def _parse_number(digits: str) -> int | float:
    """Parse an integer, using float for very long input to avoid Python's int digit limit."""
    return int(digits) if len(digits) < 1000 else float(digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
