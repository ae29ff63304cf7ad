"""Weak labeling functions. Each votes 1 (personal), -1 (not personal) or 0 (abstain) on a candidate span."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Typical format for each span kind.
_FORMAT_PATTERNS = {
    "email": r"^[A-Za-z][\w.+-]*(@| ?[\[(]at[\])])",
    "ip": r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$|^\p{XDigit}{4}:",
    "card": r"^[0-9]{4}([ -])([0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{4,5}$",
    "phone": r"^\+[1-9][0-9]{0,2}[ .(-].{7,}|^\(?[2-9][0-9]{2}(\) ?|-)[0-9]{3}-[0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2}( [A-Z0-9]{4}){3}",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z]).{32}",
}
# Placeholder numbers made of repeated or sequential digits.
_PLACEHOLDER_PATTERN = r"^\W*([0-9])(\W*\1){6,}+$|^\W*0?1\W?2\W?3\W*4\W?5\W?6"

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alejandro Alice Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Claire
    Daniel David Diego Elizabeth Emily Emma Francisco François Hannah Isabel Jacques James Jane Javier
    Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas
    Manuel Maria María Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang
"""
# Known prefixes and suffixes: top-level domains, card issuers, calling codes, IBAN country codes,
# street types, given names, and well-known access key prefixes.
_GAZETTEER_PATTERNS = {
    "email": r"(?i)\W(com|org|net|edu|gov|io|uk|de|fr|es)$",
    "card": r"^(4|5[1-5]|2[2-7]|3[0468]|37|35|6011|65)[0-9 -]{12}",
    "phone": r"^\+(1|7|31|32|33|34|39|41|43|44|49|52|55|61|81|86|91)",
    "iban": r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "address": r" (Avenue|Ave|Boulevard|Court|Drive|Lane|Place|Road|Rd|Street|Way)\b|^[0-9]+ (Rue|Calle) ",
    "name": f"^({'|'.join(_GIVEN_NAMES.split())}) ",
    "secret": r"^(AKIA|AIza|ghp_|sk-|sk_live_|xox[bp]-)",
}
# Non-personal values: role mailboxes, reserved networks, toll-free numbers, places and organisations.
_NON_PERSONAL_PATTERNS = {
    "email": r"(?i)^(admin|contact|info|no-?reply|postmaster|sales|support|webmaster)\b",
    "ip": r"(?i)^((0|10|127|169\.254|192\.168|255)\.|fe80:)",
    "phone": r"^(\+1\W*)?\(?8(00|33|44|55|66|77|88)\D",
    "name": r"^(Los|New|North|Saint|San|South|The|United) | (Avenue|College|Inc|Road|Street|University)$",
}

# Context keywords that precede each span kind, and negative cues that precede non-personal numbers.
_CUES = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": "call|phone|tel|mobile|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|social security",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "address": "lives?|address|resides?|ship|adresse|dirección",
    "name": "mr|mrs|ms|dr|dear|named?|signed|herr|frau|monsieur|madame|señora?",
    "secret": "token|secret|password|passwd|key",
}
_NEGATIVE_CUES = "version|release|build|order|invoice|isbn|serial|sku|tracking|section|commit|checksum"


def _matches(span: Column, field: str, patterns: Mapping[str, str]) -> Column:
    """Check whether a field matches the pattern for the span's kind."""
    conditions = (
        when(span["kind"] == kind, span[field].rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return coalesce(*conditions, lit(False))


def _vote(is_negative: Column, is_positive: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _preceding_cue_pattern(cues: str) -> str:
    """Build a regex matching text that ends with a cue followed by at most two lowercase words."""
    return rf"(?U)(?<!\p{{L}})(?i:{cues})(\W+\p{{Ll}}+){{0,2}}\W*$"


def by_form(span: Column) -> Column:
    return _vote(
        span["value"].rlike(_PLACEHOLDER_PATTERN),
        _matches(span, "value", _FORMAT_PATTERNS),
    )


def by_check(span: Column) -> Column:
    return _vote(~span["valid"], span["valid"])


def by_gazetteer(span: Column) -> Column:
    return _vote(
        _matches(span, "value", _NON_PERSONAL_PATTERNS),
        _matches(span, "value", _GAZETTEER_PATTERNS),
    )


def by_cue(span: Column) -> Column:
    cue_patterns = {kind: _preceding_cue_pattern(cues) for kind, cues in _CUES.items()}
    return _vote(
        span["before"].rlike(_preceding_cue_pattern(_NEGATIVE_CUES)),
        _matches(span, "before", cue_patterns),
    )


def by_boundary(span: Column) -> Column:
    """Vote against a span that is a substring of a longer word or number."""
    is_partial_token = span["before"].rlike(r"(\w|[0-9][.-])\z") | span["after"].rlike(
        r"^(\w|[.-][0-9])"
    )
    return _vote(is_partial_token, lit(False))


LABELERS: dict[str, Callable[[Column], Column]] = {
    "form": by_form,
    "check": by_check,
    "gazetteer": by_gazetteer,
    "cue": by_cue,
    "boundary": by_boundary,
}
