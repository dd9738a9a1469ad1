"""Column expressions that generate format-preserving surrogates for PII entities.

An entity is a ``kind`` and an ``identity``: its value with case or separators normalized where they are insignificant.
"""

import hashlib
import hmac
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.llm.pii_patterns import (
    CODE_ALPHABETS,
    GENDERED_ENDING,
    GIVEN_NAMES,
    WORD_ALPHABETS,
)

_KINDS_WITH_SEPARATORS = ("card", "iban", "national_id", "phone")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", "name", "street")


def normalize_identity(kind: Column, value: Column) -> Column:
    """Normalize ``value`` to its canonical form by stripping separators or lowercasing, depending on ``kind``."""
    return (
        F.when(
            kind.isin(*_KINDS_WITH_SEPARATORS), F.regexp_replace(value, "[^0-9A-Z]", "")
        )
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )


def match_format(kind: Column, surrogate: Column, value: Column) -> Column:
    """Apply the separators or capitalization of ``value`` to ``surrogate``."""
    separators = F.split(value, "[0-9A-Z]")
    chars = F.split(surrogate, "")
    cased_chars = F.zip_with(
        F.split(value, ""),
        chars,
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind.isin(*_KINDS_WITH_SEPARATORS), interleave(separators, chars))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.array_join(cased_chars, ""))
        .otherwise(surrogate)
    )


def interleave(first: Column, second: Column) -> Column:
    """Interleave two string arrays into a single string. The arrays may differ in length."""
    return F.array_join(
        F.zip_with(first, second, lambda left, right: F.concat_ws("", left, right)), ""
    )


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the given names within each script and gender, and of the initials.

    The mapping is one-to-one and no name maps to itself, so it needs no collision check.
    """
    mapping = {}
    for names in (*GIVEN_NAMES.values(), string.ascii_lowercase):
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return mapping


def keyed_seed(key: str, *fields: Column) -> Column:
    """Return a keyed hash of ``fields`` that cannot be recomputed or brute-forced without the key."""
    inner, outer = (
        F.lit(hashlib.sha256(f"{side}:{key}".encode()).hexdigest())
        for side in ("inner", "outer")
    )
    return F.sha2(F.concat(outer, F.sha2(F.concat_ws(":", inner, *fields), 256)), 256)


def generate_candidate(
    kind: Column, identity: Column, seed: Column, extra_pairs: int
) -> Column:
    """Generate a surrogate of the same kind, script and format.

    Check digits are valid, and house numbers never start with 0. If a format has too few unused values for all its
    entities, ``extra_pairs`` lengthens it by that many character pairs, or lets IPv4 octets change their digit count.
    """
    template = F.concat(F.repeat(F.left(identity, F.lit(2)), extra_pairs), identity)
    suffix = F.regexp_extract(identity, rf"(?<=...){GENDERED_ENDING}$|[. ][^. ]+$", 0)
    stem = F.left(template, F.length(template) - F.length(suffix))
    scrambled_text = F.regexp_replace(
        F.concat(_scramble(stem, seed, WORD_ALPHABETS), suffix), r"^0(?=\w* )", "1"
    )
    scrambled_code = _scramble(
        F.concat(identity, F.lit("00" * extra_pairs)), seed, CODE_ALPHABETS
    )
    return (
        F.when(kind.isin("email", "name", "street"), scrambled_text)
        .when(
            kind == "card",
            _append_luhn_digit(
                F.concat(F.left(identity, F.lit(1)), F.substr(scrambled_code, F.lit(3)))
            ),
        )
        .when(
            kind == "iban",
            _build_iban(F.left(identity, F.lit(2)), F.substr(scrambled_code, F.lit(5))),
        )
        .when(kind == "ipv4", _generate_ipv4_address(identity, seed, extra_pairs))
        .otherwise(scrambled_code)
    )


def _scramble(
    text: Column, seed: Column, alphabets: Sequence[tuple[str, str]]
) -> Column:
    """Randomize each character within its character class. Characters in no class, such as punctuation, are kept."""

    def randomize_char(character: Column, position: Column) -> Column:
        replacements = (
            F.when(
                character.rlike(pattern),
                F.substring(
                    F.lit(choices), _random_index(seed, position, len(choices)) + 1, 1
                ),
            )
            for pattern, choices in alphabets
        )
        return F.coalesce(*replacements, character)

    return F.array_join(F.transform(F.split(text, ""), randomize_char), "")


def _random_index(seed: Column, position: Column, n_choices: int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(n_choices)).cast("int")


def _generate_ipv4_address(
    identity: Column, seed: Column, allow_any_length: int
) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if allow_any_length:
            return _random_index(seed, position, 256)
        single_digit_case = F.when(
            F.length(octet) == 1, 1 + _random_index(seed, position, 9)
        )
        return single_digit_case.when(
            F.length(octet) == 2, 10 + _random_index(seed, position, 90)
        ).otherwise(100 + _random_index(seed, position, 155))

    return F.array_join(
        F.transform(F.split(identity, r"\."), randomize_octet).cast("array<string>"),
        ".",
    )


def _append_luhn_digit(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def accumulate_mod97(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), accumulate_mod97
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)
