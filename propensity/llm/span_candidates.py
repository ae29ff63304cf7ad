"""Candidate span extraction for personal data (PII) detection.

Base patterns match e-mail addresses, IPv4 addresses, card numbers and international phone numbers.
Base matches that pass validation are always reported; those that fail are used only as training
examples. Loose patterns propose additional spans, which the weakly supervised classifier must accept.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column

from propensity.llm.batches import apply_text_udf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "address", "name", "secret")
BASE = "base"
FAILED = "failed"
PROPOSED = "proposed"

_CONTEXT_CHARS = 40
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "origin": pa.string(),
        "valid": pa.bool_(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)
_SCHEMA = """array<struct<kind: string, start: int, end: int, origin: string, valid: boolean,
    value: string, before: string, after: string>>"""

SpanMatcher = Callable[[str], Iterator[tuple[int, int]]]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_card(value: str) -> bool:
    return 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value)


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_EMAIL_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")


def _email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of leftmost e-mail matches. Matching from the @ avoids rescanning long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART_REVERSE.match(text, cursor, domain.start()):
            cursor = domain.end()
            yield local_part.start(), cursor


def _regex_matcher(pattern: str, overlapped: bool = False) -> SpanMatcher:
    compiled = regex.compile(pattern)
    return lambda text: (
        match.span() for match in compiled.finditer(text, overlapped=overlapped)
    )


@dataclass(frozen=True)
class SpanFinder:
    """A matcher run only on texts containing a substring in ``needs``. ``check`` returns None to abstain."""

    kind: str
    needs: tuple[str, ...]
    spans: SpanMatcher
    check: Callable[[str], bool | None] = lambda value: None


_DIGIT_CHARS = tuple("0123456789")
_OBFUSCATED_EMAIL = (
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
)
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
_DATE = r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"

_BASE_FINDERS = (
    SpanFinder("email", ("@",), _email_spans),
    SpanFinder(
        "ip",
        _DIGIT_CHARS,
        _regex_matcher(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _has_valid_octets,
    ),
    SpanFinder(
        "card", _DIGIT_CHARS, _regex_matcher(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    SpanFinder(
        "phone",
        ("+",),
        _regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
)
_LOOSE_FINDERS = (
    SpanFinder("email", ("[at]", "(at)"), _regex_matcher(_OBFUSCATED_EMAIL)),
    SpanFinder(
        "ip",
        (":",),
        _regex_matcher(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}\b"),
        _is_ipv6,
    ),
    SpanFinder(
        "card",
        _DIGIT_CHARS,
        _regex_matcher(r"\b[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{4,5}\b"),
        _passes_luhn,
    ),
    SpanFinder(
        "phone",
        _DIGIT_CHARS,
        _regex_matcher(r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"),
    ),
    SpanFinder(
        "phone", ("0",), _regex_matcher(r"\b0[1-9][0-9]{0,3}(?:[ /-][0-9]{2,8}){1,4}\b")
    ),
    SpanFinder("iban", _DIGIT_CHARS, _regex_matcher(_IBAN), _passes_mod_97),
    SpanFinder(
        "national_id", ("-",), _regex_matcher(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
    ),
    SpanFinder("birth_date", _DIGIT_CHARS, _regex_matcher(_DATE)),
    SpanFinder(
        "address",
        _DIGIT_CHARS,
        _regex_matcher(r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,30}){2,3}\b"),
    ),
    SpanFinder(
        "name",
        (" ",),
        _regex_matcher(r"\b\p{Lu}\p{Ll}{1,30} \p{Lu}\p{Ll}{1,30}\b", overlapped=True),
    ),
    SpanFinder(
        "secret",
        ("=", ":"),
        _regex_matcher(r"""[=:] ?["']?\K[A-Za-z0-9][A-Za-z0-9_+/-]{19,}"""),
    ),
)


def candidate_spans(text: Column | str = "text") -> Column:
    """Return an array of all candidate spans in each full text, ordered by kind and start.

    ``start`` and ``end`` are zero-based code point offsets, with ``end`` exclusive. ``origin`` is ``base``,
    ``failed`` or ``proposed``. ``valid`` is the validation result, or null if there is no check. ``before``
    and ``after`` hold the surrounding context. Null and empty texts yield an empty array.
    """

    def find_batch_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_candidates(text) for text in texts.to_pylist()],
            pa.list_(_CANDIDATE_TYPE),
        )

    return apply_text_udf(find_batch_candidates, text, _SCHEMA)


def find_candidates(text: str) -> list[tuple]:
    """Find the candidate spans in one text, skipping proposed spans that overlap a base span."""
    finders = (*_BASE_FINDERS, *_LOOSE_FINDERS)
    matched_prefilters = {
        substrings
        for substrings in {finder.needs for finder in finders}
        if any(map(text.__contains__, substrings))
    }
    candidates, base_mask = [], bytearray(len(text))
    for index, finder in enumerate(finders):
        for start, end in (
            finder.spans(text) if finder.needs in matched_prefilters else ()
        ):
            value = text[start:end]
            valid = finder.check(value)
            origin = (
                PROPOSED
                if index >= len(_BASE_FINDERS)
                else FAILED if valid is False else BASE
            )
            if origin == BASE:
                base_mask[start:end] = b"\1" * len(value)
            if origin != PROPOSED or not any(base_mask[start:end]):
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                candidates.append(
                    (finder.kind, start, end, origin, valid, value, before, after)
                )
    return sorted(
        candidates, key=lambda candidate: (KINDS.index(candidate[0]), *candidate[1:3])
    )
