"""Column expressions that generate a surrogate for a PII entity, preserving its type, gender, script and format.

Each mention is first normalised to a canonical value, so that ``(212) 555-0100`` and ``+1 212 555 0100``
resolve to the same entity. That value is assigned a surrogate, which is then formatted to match each mention.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_join,
    array_min,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_format,
    date_sub,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    trunc,
    try_element_at,
    try_to_date,
    unhex,
    upper,
    when,
    xxhash64,
    year,
    zip_with,
)

from topicmill.functions.expressions import let, string_array
from topicmill.llm.pii_patterns import (
    ADDRESS_PART,
    DATE_FORMATS,
    GIVEN_NAMES,
    KEY_PREFIX,
)

# Number of trailing digits that identify a phone number, with or without a country or trunk prefix.
PHONE_DIGITS = 9
# A surrogate grows by a character after every this many collisions, so a format never runs out of values.
ATTEMPTS_PER_LENGTH = 8

SEPARATOR_FORMATTED_KINDS = ("phone", "card", "ssn", "iban")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac")

# Consonants, vowels, and the typical female and male given-name suffixes, by script.
PHONEMES_BY_SCRIPT = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "а", "н"),
    "Greek": ("βγδκλμνπρτ", "αειο", "α", "ος"),
    "Arabic": ("بتجدرزسفكلمن", "اوي", "ة", "ان"),
    "Hebrew": ("בגדזלסקרשת", "וי", "ה", "אל"),
    "Devanagari": ("कगजतदनपबमरलवस", "ािीुेो", "ा", "ेश"),
    "Latin": ("bdfghklmnprstv", "aeiou", "a", "o"),
}
# Suffixes that mark gender in Russian, Polish and Greek family names.
GENDERED_SUFFIX_PATTERN = "(ова|ева|ина|ская|ов|ев|ин|ский|ska|ski|ου|ος|ης|ας)$"

# Replacement alphabet per character class. The first matching class is used; unmatched characters are unchanged.
ALPHABETS = {
    r"\p{Nd}": string.digits,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsArabic}": "".join(map(chr, range(0x0627, 0x063B))),
    r"\p{IsHebrew}": "".join(map(chr, range(0x05D0, 0x05EB))),
    r"\p{IsHan}": "".join(map(chr, range(0x4E00, 0x4E80))),
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
INITIALS = [
    ALPHABETS[char_class]
    for char_class in (r"\p{L}", r"\p{IsCyrillic}", r"\p{IsGreek}")
]
HEX_ALPHABETS = {"[0-9]": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}


def fold_case(word: Column) -> Column:
    """Case-fold a word so that it matches its uppercase spelling, e.g. ``Strauß`` and ``STRAUSS``."""
    # Without the trim in between, Spark would optimise away the inner case conversion as redundant.
    return lower(trim(upper(word)))


def canonicalize(entity_type: Column, mention: Column) -> Column:
    """Normalise a mention to the canonical value shared by all formats of the same entity."""
    alphanumeric = lower(regexp_replace(mention, "[^0-9A-Za-z]", ""))
    return (
        when(entity_type == "phone", right(alphanumeric, lit(PHONE_DIGITS)))
        .when(entity_type.isin(*SEPARATOR_FORMATTED_KINDS), alphanumeric)
        .when(entity_type == "name", fold_case(mention))
        .when(entity_type.isin(*CASE_INSENSITIVE_KINDS), lower(mention))
        .when(
            entity_type == "birth_date",
            coalesce(
                _apply_with_date_format(mention, lambda date, _: date.cast("string")),
                mention,
            ),
        )
        .otherwise(mention)
    )


def _apply_with_date_format(
    mention: Column, func: Callable[[Column, str], Column]
) -> Column:
    """Apply ``func`` to the parsed date and the first format that round-trips the mention. Invalid dates give null."""
    dates_by_format = {fmt: try_to_date(mention, fmt) for fmt in DATE_FORMATS}
    return coalesce(
        *(
            when(date_format(date, fmt) == mention, func(date, fmt))
            for fmt, date in dates_by_format.items()
        )
    )


def format_surrogate(entity_type: Column, mention: Column, surrogate: Column) -> Column:
    """Format a canonical surrogate with the separators, letter case and dialling prefix of a mention."""
    digits = regexp_replace(mention, r"\D", "")
    prefix = when(entity_type == "phone", left(digits, length(digits) - PHONE_DIGITS))
    chars = split(upper(concat_ws("", prefix, surrogate)), "")
    with_separators = zip_with(
        split(mention, "[0-9A-Za-z]"), chars, lambda sep, char: concat_ws("", sep, char)
    )

    def match_case(original_char: Column, char: Column) -> Column:
        return when(original_char != lower(original_char), upper(char)).otherwise(char)

    case_matched = zip_with(split(mention, ""), split(surrogate, ""), match_case)
    formatted_date = _apply_with_date_format(
        mention, lambda _, fmt: date_format(surrogate.try_cast("date"), fmt)
    )
    return (
        when(
            entity_type.isin(*SEPARATOR_FORMATTED_KINDS),
            array_join(with_separators, ""),
        )
        .when(entity_type.isin(*CASE_INSENSITIVE_KINDS), array_join(case_matched, ""))
        .when(
            entity_type == "name",
            when(mention == upper(mention), upper(surrogate)).otherwise(
                initcap(surrogate)
            ),
        )
        .when(entity_type == "birth_date", coalesce(formatted_date, surrogate))
        .otherwise(surrogate)
    )


def keyed_seed(key: bytes, *parts: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the parts, using a key of up to 64 bytes."""
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C)
    )
    message = concat_ws("\n", *parts).cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def listed_name_surrogate(key: bytes, value: Column) -> Column:
    """Map an initial or listed given name to another of the same script and gender. Other names give null.

    Each list is sorted by a keyed hash and each name maps to its cyclic successor, so surrogates never collide.
    """
    replacements = {}
    for names in (*GIVEN_NAMES.values(), *INITIALS):
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), hashlib.sha256)
        )
        replacements.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return try_element_at(
        map_from_arrays(
            string_array(replacements), string_array(replacements.values())
        ),
        value,
    )


def date_surrogate(key: bytes, value: Column) -> Column:
    """Map a date to another date in the same year. Invalid dates give null.

    The year's dates are sorted by a keyed hash and each maps to its cyclic successor, so surrogates never collide.
    """
    date = try_to_date(value, DATE_FORMATS[0])
    year_start = trunc(date, "year")
    candidates = array_remove(
        sequence(year_start, date_sub(add_months(year_start, 12), 1)), date
    )

    def find_successor(seed: Column) -> Column:
        def cyclic_sort_key(candidate: Column) -> Column:
            candidate_hash = xxhash64(seed, candidate)
            return struct(
                (candidate_hash < xxhash64(seed, date)).alias("wraps"),
                candidate_hash.alias("place"),
                candidate.alias("day"),
            )

        return array_min(transform(candidates, cyclic_sort_key))["day"]

    return let(keyed_seed(key, lit("birth_date"), year(date)), find_successor).cast(
        "string"
    )


def generate_surrogate(
    entity_type: Column, value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a canonical surrogate from ``seed``. The result may still collide with another value."""
    extra_length = (attempt / ATTEMPTS_PER_LENGTH).cast("int")
    padding = repeat(lit("0"), extra_length)
    prefix = regexp_extract(value, f"^{KEY_PREFIX}", 0)
    prefix = (
        when(entity_type == "secret", prefix)
        .when(entity_type == "card", left(value, lit(1)))
        .otherwise("")
    )
    suffix = when(
        entity_type == "email", regexp_extract(value, r"\.[^.]+$", 0)
    ).otherwise("")
    body = substr(
        value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
    )
    is_hex = (entity_type != "iban") & value.rlike("^[0-9A-Fa-f:-]+$")
    randomized = concat(
        prefix, _randomize_chars(concat(padding, body), is_hex, seed), suffix
    )

    def with_check_digits(number: Column) -> Column:
        card = _match_luhn_validity(value, number)
        iban = _build_iban(left(value, lit(2)), substr(number, lit(5)))
        return (
            when(entity_type == "card", card)
            .when(entity_type == "iban", iban)
            .otherwise(number)
        )

    return (
        when(entity_type == "name", _generate_name(value, gender, seed, extra_length))
        .when(entity_type == "ipv4", _generate_ipv4(value, seed, extra_length > 0))
        .when(entity_type == "address", _generate_address(value, seed, extra_length))
        .otherwise(let(randomized, with_check_digits))
    )


def _random_index(seed: Column, position: Column, n_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _random_char(alphabet: Column, seed: Column, position: Column) -> Column:
    return let(
        alphabet,
        lambda chars: substr(
            chars, _random_index(seed, position, length(chars)) + 1, lit(1)
        ),
    )


def _randomize_chars(value: Column, is_hex: Column, seed: Column) -> Column:
    """Replace each letter and digit with a random character of the same class."""

    def replace_char(char: Column, position: Column) -> Column:
        default_alphabet, hex_alphabet = (
            coalesce(
                *(
                    when(char.rlike(pattern), alphabet)
                    for pattern, alphabet in alphabets.items()
                )
            )
            for alphabets in (ALPHABETS, HEX_ALPHABETS)
        )
        return coalesce(
            _random_char(
                when(is_hex, hex_alphabet).otherwise(default_alphabet), seed, position
            ),
            char,
        )

    return array_join(transform(split(value, ""), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        return (
            when(
                index_from_right % 2 == 1, translate(digit, string.digits, "0246813579")
            )
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )


def _match_luhn_validity(original: Column, number: Column) -> Column:
    """Set the check digit so that the number passes the Luhn check if and only if the original does."""
    payload = left(number, length(number) - 1)
    return concat(
        payload,
        pmod(_luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), 10).cast(
            "string"
        ),
    )


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN by inserting the ISO 7064 check digits between a country code and an account number."""

    def mod97_step(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), mod97_step
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(value: Column, seed: Column, allow_any_length: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``allow_any_length`` is true."""

    def random_octet(octet: Column, position: Column) -> Column:
        return (
            when(allow_any_length, _random_index(seed, position, 256))
            .when(length(octet) == 1, _random_index(seed, position, 10))
            .when(length(octet) == 2, 10 + _random_index(seed, position, 90))
            .otherwise(100 + _random_index(seed, position, 156))
        ).cast("string")

    return array_join(transform(split(value, r"\."), random_octet), ".")


def _generate_address(value: Column, seed: Column, extra_length: Column) -> Column:
    """Generate an address with a synthetic street name, preserving the street type and house number length."""

    def replace_part(part: Column, position: Column) -> Column:
        min_number = F.pow(10, length(part) - 1).cast("int")
        name = _generate_name(
            lower(part),
            lit(None).cast("string"),
            concat_ws(" ", seed, position),
            extra_length,
        )
        number = (min_number + _random_index(seed, position, 9 * min_number)).cast(
            "string"
        )
        return when(part.rlike(r"^\d"), number).otherwise(initcap(name))

    parts = transform(regexp_extract_all(value, lit(ADDRESS_PART), 0), replace_part)
    return array_join(
        zip_with(
            split(value, ADDRESS_PART),
            parts,
            lambda sep, part: concat_ws("", sep, part),
        ),
        "",
    )


def _generate_name(
    value: Column, gender: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a pronounceable name in the original's script, with a similar length and a suffix matching its gender."""
    script_phonemes = (
        when(
            value.rlike(rf"^\p{{Is{script}}}"), string_array(PHONEMES_BY_SCRIPT[script])
        )
        for script in PHONEMES_BY_SCRIPT
    )

    def build_name(phonemes: Column) -> Column:
        original_suffix = regexp_extract(value, GENDERED_SUFFIX_PATTERN, 1)
        suffix = (
            when(gender == "female", phonemes[2])
            .when(gender == "male", phonemes[3])
            .otherwise(original_suffix)
        )
        stem_length = (
            greatest(length(value) - length(suffix), lit(3)) + 2 * extra_length
        ).bitwiseOR(1)
        letters = transform(
            sequence(lit(0), stem_length - 1),
            lambda i: _random_char(phonemes[i % 2], seed, i),
        )
        return concat(array_join(letters, ""), suffix)

    return let(
        coalesce(*script_phonemes, string_array(PHONEMES_BY_SCRIPT["Latin"])),
        build_name,
    )
