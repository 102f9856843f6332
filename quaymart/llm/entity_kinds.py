"""Detection, normalization, surrogate generation and formatting for each kind of PII, using only Spark SQL.

A *mention* is the string as it appears in a text, and its *value* is the normalized form shared by its variants.
A *surrogate* is a synthetic replacement value, formatted to match each mention.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaymart.llm.columns import let
from quaymart.llm.person_names import (
    GENDER_ENDINGS,
    GIVEN_NAMES,
    SENTENCE_OPENERS,
    TITLES,
)
from quaymart.llm.street_names import ADDRESS_PATTERN, COMMON_PART_PATTERN

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9a-fA-F]{1,4}"
_NAME = (
    rf"(?!(?:{'|'.join(SENTENCE_OPENERS)}){_END})"
    r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
)
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?=(?:{_GIVEN_NAME}) {_NAME}))({_NAME}(?: {_NAME}){{0,2}}){_END}"
)
_KEY_PREFIX = "AKIA|ASIA|gh[pousr]_"
_ASSIGNED_SECRET = (
    r"""(?<=[=:] ?["']?)(?<=(?i:password|passwd|secret|token|api_key|apikey)["']? ?[=:] ?["']?)"""
    r"""(?=[^\s"',;&\d]{0,63}+\d)[^\s"',;&]{5,}[^\s"',;&.)]"""
)

# Replacement characters for each regex character class. The first matching class takes precedence.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"[\p{IsLatin}&&\p{Lu}]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسشعفقكلمنه",
    r"\p{IsHebrew}": "בגדהזחטלמנספרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमयरलवशस",
    r"\p{IsHiragana}": "あかきさしたちなのはひまみやゆり",
    r"\p{IsKatakana}": "アカキサシタチナノハヒマミヤユリ",
    r"\p{IsHangul}": "경민서성수영우윤은재정준지진현호",
    r"\p{IsHan}": "安成春德海和宏佳建金明平清文永志",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


@dataclass(frozen=True)
class SurrogateSampler:
    """Keyed pseudorandom sampler for one surrogate attempt. The result may be `extra` characters longer."""

    seed: Column
    extra: Column

    def number(self, index: Column | int, upper_bound: Column | int) -> Column:
        digest = F.sha2(F.concat(self.seed, F.lit(index).cast("string")), 256)
        return (
            F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint") % upper_bound
        ).cast("int")

    def like(self, template: Column, alphabets: dict[str, str] = _ALPHABETS) -> Column:
        """Replace each letter and digit with a random character of the same class, keeping all other characters."""

        def replace_char(char: Column, index: Column) -> Column:
            choices = F.coalesce(
                *(
                    F.when(char.rlike(pattern), pool)
                    for pattern, pool in alphabets.items()
                ),
                char,
            )
            return let(
                choices,
                lambda pool: F.substring(
                    pool, self.number(index, F.length(pool)) + 1, 1
                ),
            )

        padded = F.rpad(template, F.length(template) + self.extra, template)
        return F.array_join(F.transform(_split_characters(padded), replace_char), "")


@dataclass(frozen=True)
class EntityKind:
    pattern: str
    value: Callable[[Column], Column]
    imitate: Callable[[Column, SurrogateSampler], Column]
    write: Callable[[Column, Column, Column], Column]


def extract_person_names(text: Column) -> Column:
    """Extract distinct words from names starting with a title or known given name, sorted before their prefixes."""
    full_names = F.regexp_extract_all(text, F.lit(_PERSON), 1)
    return F.sort_array(
        F.array_distinct(
            F.flatten(F.transform(full_names, lambda name: F.split(name, " ")))
        ),
        False,
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches all PII mentions in a text, including every occurrence of its extracted `names`."""
    base_pattern = "|".join(
        [
            *(kind.pattern for name, kind in ENTITY_KINDS.items() if name != "name"),
            _ASSIGNED_SECRET,
        ]
    )
    name_variants = F.concat(names, F.transform(names, lambda name: F.upper(name)))
    return F.concat(
        F.concat_ws("|", F.lit(f"{_START}(?:{base_pattern}"), name_variants),
        F.lit(f"){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return a mention's entity kind. If none matches, it must be a secret from a password or token assignment."""
    kind_cases = (
        F.when(mention.rlike(f"^(?:{kind.pattern})$"), name)
        for name, kind in ENTITY_KINDS.items()
    )
    return F.coalesce(*kind_cases, F.lit("secret"))


def dispatch_by_kind(
    kind: Column, build_expr: Callable[[EntityKind], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(kind == name, build_expr(rules))
            for name, rules in ENTITY_KINDS.items()
        )
    )


def interleave(gaps: Column, values: Column) -> Column:
    """Concatenate alternating elements of `gaps` and `values`, starting with a gap, until both are exhausted."""
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^A-Z0-9]", "")


def _normalize_phone_number(mention: Column) -> Column:
    return _strip_separators(
        F.regexp_replace(mention, r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)", "")
    )


def _with_luhn_digit(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(_split_characters(F.reverse(digits)), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _normalize_card_number(mention: Column) -> Column:
    """Strip separators, returning null if the Luhn check fails, since the mention is then not a card number."""
    return let(
        _strip_separators(mention),
        lambda card: F.when(
            card == _with_luhn_digit(F.left(card, F.length(card) - 1)), card
        ),
    )


def _generate_card_surrogate(value: Column, draw: SurrogateSampler) -> Column:
    account = draw.like(F.substring(value, 3, F.length(value) - 3))
    return let(F.concat(F.substring(value, 1, 2), account), _with_luhn_digit)


def _generate_iban_surrogate(value: Column, draw: SurrogateSampler) -> Column:
    country = F.substring(value, 1, 2)

    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def with_check_digits(account: Column) -> Column:
        remainder = F.aggregate(
            _split_characters(F.concat(account, country, F.lit("00"))),
            F.lit(0),
            update_mod97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(draw.like(F.substr(value, F.lit(5))), with_check_digits)


def _generate_ipv4_surrogate(value: Column, draw: SurrogateSampler) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        width = F.when(draw.extra == 0, F.length(original))
        low = F.when(width == 3, 100).when(width == 2, 10).otherwise(1)
        high = F.when(width == 1, 10).when(width == 2, 100).otherwise(255)
        return (low + draw.number(index, high - low)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_phone_surrogate(value: Column, draw: SurrogateSampler) -> Column:
    """Generate a phone number whose area code and exchange do not start with 0 or 1."""
    digits = draw.like(value)
    for position in (1, 4):
        digits = F.overlay(
            digits, (2 + draw.number(-position, 8)).cast("string"), position
        )
    return digits


def _generate_hex_surrogate(value: Column, draw: SurrogateSampler) -> Column:
    return draw.like(value, {"[0-9a-f]": "0123456789abcdef"})


def _generate_secret_surrogate(value: Column, draw: SurrogateSampler) -> Column:
    prefix = F.regexp_extract(value, f"^(?:{_KEY_PREFIX})", 0)
    prefixed = F.concat(prefix, draw.like(F.substr(value, F.length(prefix) + 1)))
    return F.when(
        value.rlike("^(?=.*[a-f])[0-9a-f]+$"), _generate_hex_surrogate(value, draw)
    ).otherwise(prefixed)


def _make_suffix_preserving_generator(
    suffix_regex: str,
) -> Callable[[Column, SurrogateSampler], Column]:
    def generate_surrogate(value: Column, draw: SurrogateSampler) -> Column:
        return F.concat(
            draw.like(F.regexp_replace(value, suffix_regex, "")),
            F.regexp_extract(value, suffix_regex, 0),
        )

    return generate_surrogate


def _generate_address_surrogate(value: Column, draw: SurrogateSampler) -> Column:
    """Generate a new street name and house number, preserving the street type."""

    def generate_word(word: Column, index: Column) -> Column:
        word_sampler = SurrogateSampler(F.concat_ws(":", index, draw.seed), draw.extra)
        surrogate = _make_suffix_preserving_generator(COMMON_PART_PATTERN)(
            word, word_sampler
        )
        return F.regexp_replace(
            surrogate, F.lit("^0"), (1 + word_sampler.number(-1, 9)).cast("string")
        )

    return F.array_join(F.transform(F.split(value, " "), generate_word), " ")


def _format_as_is(mention: Column, value: Column, surrogate: Column) -> Column:
    return surrogate


def _match_case(mention: Column, value: Column, surrogate: Column) -> Column:
    def copy_case(original: Column, char: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(char)).otherwise(char)

    mixed_case = F.array_join(
        F.zip_with(_split_characters(mention), _split_characters(surrogate), copy_case),
        "",
    )
    return (
        F.when(mention == value, surrogate)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(mixed_case)
    )


def _match_separators(mention: Column, value: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's separators, preserving any prefix such as a country code."""
    prefix = F.left(
        _strip_separators(mention),
        F.length(_strip_separators(mention)) - F.length(value),
    )
    return interleave(
        F.split(mention, "[A-Z0-9]"), _split_characters(F.concat(prefix, surrogate))
    )


# When patterns overlap, the kind listed first takes precedence.
ENTITY_KINDS = {
    "email": EntityKind(
        r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+'-]{0,63}+@(?:[\p{L}\p{M}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        F.lower,
        _make_suffix_preserving_generator(r"\.[^.]+$"),
        _match_case,
    ),
    "iban": EntityKind(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        _strip_separators,
        _generate_iban_surrogate,
        _match_separators,
    ),
    "card": EntityKind(
        r"(?=\d)(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5})",
        _normalize_card_number,
        _generate_card_surrogate,
        _match_separators,
    ),
    "ipv4": EntityKind(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        lambda mention: mention,
        _generate_ipv4_surrogate,
        _format_as_is,
    ),
    "ipv6_or_mac": EntityKind(
        rf"(?={_HEX}+:)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}|(?:{_HEX}:){{5}}{_HEX})",
        F.lower,
        _generate_hex_surrogate,
        _match_case,
    ),
    "ssn": EntityKind(
        r"\d{3}-\d\d-\d{4}",
        _strip_separators,
        lambda value, draw: draw.like(value),
        _match_separators,
    ),
    "phone": EntityKind(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}|\+\d{1,3}(?:[ .-]?\(?\d\)?){6,11}[ .-]?\d",
        _normalize_phone_number,
        _generate_phone_surrogate,
        _match_separators,
    ),
    "address": EntityKind(
        ADDRESS_PATTERN, F.lower, _generate_address_surrogate, _match_case
    ),
    "secret": EntityKind(
        rf"(?:{_KEY_PREFIX})[A-Za-z\d]{{16,}}",
        lambda mention: mention,
        _generate_secret_surrogate,
        _format_as_is,
    ),
    "name": EntityKind(
        r"[\p{L}\p{M}'’-]+",
        F.lower,
        _make_suffix_preserving_generator(f"(?<=..)(?:{'|'.join(GENDER_ENDINGS)})$"),
        _match_case,
    ),
}
