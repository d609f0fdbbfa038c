"""Regex patterns that generate candidate PII spans, and the labelers that vote on them.

Patterns use possessive quantifiers and match only from the start of a run, so matching time is
linear in the text length and Java's regex engine does not recurse, however long the run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    translate,
    upper,
    when,
)

# Gazetteers: common given names and surnames, street words, top-level domains and mail providers,
# and the prefixes of well-known access tokens.
GIVEN_NAMES = """alice ana anna carlos carmen david elena emma hans james jane jean jennifer john
    josé juan julia laura linda luis maria marie mary michael paul peter pierre robert sarah sophie
    susan thomas william"""
SURNAMES = """brown davis doe dubois fischer garcia garcía gonzalez johnson jones lopez martin
    martinez miller müller rodriguez schmidt schneider smith taylor weber williams wilson"""
STREET_WORDS = (
    "avenue ave boulevard court drive lane place road rd square st street way"
)
MAIL_DOMAINS = "com de edu es fr gov io net org uk"
TOKEN_PREFIXES = "aiza akia ghp_ glpat- sk- sk_live_ xoxb- xoxp-"

# Keywords that typically precede a value of each PII type, and keywords that indicate non-PII.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email mail reach write",
    "ip": "address client host ip login server",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call cell contact fax mobile phone reach tel telefon teléfono téléphone",
    "ssn": "security social ssn taxpayer",
    "secret": "api_key apikey bearer key passwd password secret token",
    "name": "dear dr frau herr madame monsieur mr mrs ms name señor señora signed sincerely",
    "address": "address adresse deliver dirección live lives resides ship",
}
NEGATIVE_KEYWORDS = (
    "build checksum commit invoice isbn md5 order part release serial sha sku version"
)

# The order in which spans are listed.
PII_TYPES = tuple(CONTEXT_KEYWORDS)

# Cheap prefilters that let most texts skip the full patterns.
PREFILTER_PATTERNS = {
    "at_sign": "@",
    "spelled_at": r"[\[(]at[\])]",
    "digit": "[0-9]",
    "any": "",
}

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_AT_MOST_TWO_WORDS = r"(?:\P{L}+\p{L}+){0,2}\P{L}+$"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class CandidatePattern:
    """A regex that matches candidates of one PII type.

    ``well_formed`` validates a candidate's format, and ``head`` and ``tail`` match known prefixes
    and suffixes. A ``certain`` candidate is accepted or rejected on its format alone.
    """

    kind: str
    hint: str
    pattern: str
    well_formed: Callable[[Column], Column] | None = None
    head: str = ""
    tail: str = ""
    certain: bool = False


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_card_number(value: Column) -> Column:
    """Check for 13 to 19 digits and a valid Luhn sum (every second from the right is doubled)."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_HOST}(?:\.{_HOST})++",
        lambda value: lit(True),
        tail=rf"\.{_any_of(MAIL_DOMAINS)}",
        certain=True,
    ),
    CandidatePattern(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        certain=True,
    ),
    CandidatePattern(
        "card",
        "digit",
        "[0-9](?:[ -]?[0-9])++",
        _is_valid_card_number,
        head="[3-6]",
        certain=True,
    ),
    CandidatePattern(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        head=r"\+[1-9]",
        certain=True,
    ),
    CandidatePattern(
        "email",
        "spelled_at",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ ?[\[(]at[\])] ?{_HOST}(?:(?:\.| ?[\[(]dot[\])] ?){_HOST})++",
        lambda value: lit(True),
        tail=rf"\W{_any_of(MAIL_DOMAINS)}",
    ),
    CandidatePattern(
        "phone",
        "digit",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    CandidatePattern(
        "ssn",
        "digit",
        "(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    CandidatePattern(
        "secret",
        "digit",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?![0-9-]++(?!\w))[\w-]{20,}+",
        head=_any_of(TOKEN_PREFIXES),
    ),
    CandidatePattern(
        "name",
        "any",
        rf"{_CAPITALISED} {_CAPITALISED}(?! \p{{Lu}}\p{{Ll}})",
        head=f"{_any_of(GIVEN_NAMES)} ",
        tail=f" {_any_of(SURNAMES)}",
    ),
    CandidatePattern(
        "address",
        "digit",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}+",
        tail=f" {_any_of(STREET_WORDS)}",
    ),
)

# The vote that each labeler casts when it fires. It abstains otherwise.
LABELER_VOTES = {
    "well_formed": 1,
    "malformed": -1,
    "repetitive": -1,
    "known_head": 1,
    "known_tail": 1,
    "announced": 1,
    "announced_as_other": -1,
    "inside_longer_token": -1,
    "unsupported": -1,
}
SHAPE_FEATURES = ("long", "mixed_case", "quoted")


def dispatch_by_pattern(
    build_expr: Callable[[CandidatePattern], Column | None],
) -> Column:
    """Evaluate ``build_expr`` for each row's ``proposer`` pattern; null where it returns None."""
    cases = ((i, build_expr(pattern)) for i, pattern in enumerate(CANDIDATE_PATTERNS))
    return coalesce(
        *(when(col("proposer") == i, expr) for i, expr in cases if expr is not None)
    )


def build_candidate_flags(
    value: Column, before: Column, after: Column
) -> dict[str, Column]:
    """Build the labeler and shape flag columns from a candidate and its surrounding text."""
    lowered = lower(value)

    def follows_keyword(keywords: str) -> Column:
        return lower(before).rlike(
            r"(?<!\p{L})" + _any_of(keywords) + _AT_MOST_TWO_WORDS
        )

    def dispatch_flag(
        build_expr: Callable[[CandidatePattern], Column | None],
    ) -> Column:
        return coalesce(dispatch_by_pattern(build_expr), lit(False))

    well_formed = dispatch_by_pattern(
        lambda p: p.well_formed(value) if p.well_formed else None
    )
    has_known_prefix = dispatch_flag(
        lambda p: lowered.rlike(f"^{p.head}") if p.head else None
    )
    has_known_suffix = dispatch_flag(
        lambda p: lowered.rlike(f"{p.tail}$") if p.tail else None
    )
    has_keyword = dispatch_flag(lambda p: follows_keyword(CONTEXT_KEYWORDS[p.kind]))
    has_no_validator = dispatch_flag(lambda p: None if p.well_formed else lit(True))
    return {
        "well_formed": well_formed.eqNullSafe(True),
        "malformed": well_formed.eqNullSafe(False),
        "repetitive": lowered.rlike(r"^(\S++) \1$|^\W*+(\w)(?:\2|\W)*+$"),
        "known_head": has_known_prefix,
        "known_tail": has_known_suffix,
        "announced": has_keyword,
        "announced_as_other": follows_keyword(NEGATIVE_KEYWORDS),
        "inside_longer_token": before.rlike(r"\w-?\z") | after.rlike(r"^-?\w"),
        "unsupported": has_no_validator
        & ~(has_known_prefix | has_known_suffix | has_keyword),
        "long": length(value) >= 24,
        "mixed_case": (value != lowered) & (value != upper(value)),
        "quoted": before.rlike(r"""["']\z""") & after.rlike(r"""^["']"""),
    }
