"""Format-preserving pseudonymisation of PII, implemented with built-in Spark functions.

A value that matches a format and passes its validation is parsed into an array of symbols, each
with its own radix. A keyed Feistel network encrypts the array, and the result is rendered in the
original format, so a card number maps to another valid card number and a date to another valid
date. The mapping is deterministic across documents, and distinct values never collide.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10

_ALPHABET = digits + ascii_uppercase + ascii_lowercase
# The years 1900 to 2099 contain 17 * 4297 days, so two symbols encode the range exactly.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """Rules for matching, validating, parsing and formatting one type of PII.

    `read` parses a `valid` match of `pattern` into an array of (`value`, `radix`) symbols.
    `write` builds the pseudonym from the match and the encrypted symbol values. Formats with the
    same `kind` share a permutation, so a value maps consistently across notations.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, evaluating `expr` once however often it is referenced."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def _symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_integers(text: Column, pattern: str = "[0-9]+") -> Column:
    return _extract_matches(text, pattern).cast("array<int>")


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(segments, replacements, lambda x, y: F.concat_ws("", x, y)), ""
    )


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding item of `replacements`."""
    return _interleave(F.split(text, pattern), replacements.cast("array<string>"))


def _read_digits(text: Column, pattern: str = "[0-9]") -> Column:
    return F.transform(
        _extract_integers(text, pattern), lambda digit: _symbol(digit, 10)
    )


def _card_format() -> PiiFormat:
    """Build the format for Luhn-valid cards of 13 to 19 digits, keeping the first (network) digit."""
    inner_digit_pattern = "(?<!^)[0-9](?!$)"

    def luhn_remainder(number: Column) -> Column:
        weighted_digits = F.transform(
            F.reverse(_extract_integers(number, "[0-9]")),
            lambda digit, i: F.when(
                (i % 2 == 1) & (digit < 9), digit * 2 % 9
            ).otherwise(digit),
        )
        return (
            F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: acc + digit) % 10
        )

    def write(match: Column, values: Column) -> Column:
        payload = F.left(
            _replace_matches(match, inner_digit_pattern, values), F.length(match) - 1
        )
        check_digit = (10 - luhn_remainder(F.concat(payload, F.lit("0")))) % 10
        return F.concat(payload, check_digit.cast("string"))

    return PiiFormat(
        "card",
        r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lambda match: _read_digits(match, inner_digit_pattern),
        write,
        lambda match: luhn_remainder(match) == 0,
    )


def _iban_format() -> PiiFormat:
    """Build the format for mod-97-valid IBANs, keeping the country code and any bank letters."""
    account_digit_pattern = "(?<=.{4})[0-9]"

    def mod97_remainder(iban: Column) -> Column:
        rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
        values = F.transform(
            _extract_matches(rotated, r"\w"),
            lambda char: F.conv(char, 36, 10).cast("int"),
        )
        return F.aggregate(
            values,
            F.lit(0),
            lambda acc, value: (acc * F.when(value < 10, 10).otherwise(100) + value)
            % 97,
        )

    def set_check_digits(iban: Column) -> Column:
        check_digits = 98 - mod97_remainder(F.overlay(iban, F.lit("00"), 3))
        return F.overlay(iban, F.format_string("%02d", check_digits), 3)

    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        lambda match: _read_digits(match, account_digit_pattern),
        lambda match, values: _bind_once(
            _replace_matches(match, account_digit_pattern, values), set_check_digits
        ),
        lambda match: set_check_digits(match) == match,
    )


def _ssn_format() -> PiiFormat:
    """Build the format for US SSNs. No part may be zero, and the area cannot be 666 or above 899."""

    def read(match: Column) -> Column:
        area, group, serial = (_extract_integers(match)[i] for i in range(3))
        area = F.when(area > 666, area - 1).otherwise(area)
        return F.array(
            _symbol(area - 1, 898), _symbol(group - 1, 99), _symbol(serial - 1, 9999)
        )

    def write(match: Column, values: Column) -> Column:
        area, group, serial = (values[i] + 1 for i in range(3))
        area = F.when(area >= 666, area + 1).otherwise(area)
        return F.format_string("%03d-%02d-%04d", area, group, serial)

    return PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", read, write)


def _north_american_phone_format() -> PiiFormat:
    """Build the format for ten-digit phone numbers starting with 2 to 9, keeping any +1 prefix."""
    national_digit_pattern = r"[0-9](?!(?:\D*\d){10})"

    def min_digit(index: Column) -> Column:
        return F.when(index == 0, 2).otherwise(0)

    def read(match: Column) -> Column:
        return F.transform(
            _extract_integers(match, national_digit_pattern),
            lambda digit, i: _symbol(digit - min_digit(i), 10 - min_digit(i)),
        )

    def write(match: Column, values: Column) -> Column:
        national_digits = F.transform(values, lambda value, i: value + min_digit(i))
        return _replace_matches(match, national_digit_pattern, national_digits)

    grouped_pattern = (
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
    )
    return PiiFormat("phone", grouped_pattern + r"|\+1[2-9]\d{9}", read, write)


def _international_phone_format() -> PiiFormat:
    """Build the format for "+" followed by 8 to 15 digits, keeping the first two (the region)."""
    local_digit_pattern = r"(?<=\d\D{0,2}\d\D{0,2})[0-9]"
    return PiiFormat(
        "international phone",
        r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        lambda match: _read_digits(match, local_digit_pattern),
        lambda match, values: _replace_matches(match, local_digit_pattern, values),
    )


def _ip_address_format() -> PiiFormat:
    """Build the format for IPv4 addresses, keeping the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def encode_octet(octet: Column) -> Column:
        radix = F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
        return _symbol(octet - lower_bound(octet), radix)

    def write(match: Column, values: Column) -> Column:
        octets = F.zip_with(
            _extract_integers(match),
            values,
            lambda octet, value: lower_bound(octet) + value,
        )
        return _replace_matches(match, "[0-9]+", octets)

    return PiiFormat(
        "ip",
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        lambda match: F.transform(_extract_integers(match), encode_octet),
        write,
        lambda match: F.array_max(_extract_integers(match)) <= 255,
    )


def _date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build the format for valid dates from 1900 to 2099 in the given `field_order`, e.g. "ymd"."""

    def parse_date(match: Column) -> Column:
        parts = (
            _extract_matches(match, "[0-9]+")[field_order.index(field)]
            for field in "ymd"
        )
        return F.concat_ws("-", *parts).try_cast("date")

    def read(match: Column) -> Column:
        day_offset, (high_radix, low_radix) = (
            F.datediff(parse_date(match), F.lit(_FIRST_DAY)),
            _DAY_RADICES,
        )
        return F.array(
            _symbol(F.floor(day_offset / low_radix), high_radix),
            _symbol(day_offset % low_radix, low_radix),
        )

    def write(match: Column, values: Column) -> Column:
        new_date = F.date_add(
            F.lit(_FIRST_DAY), values[0] * _DAY_RADICES[1] + values[1]
        )
        parts = F.split(new_date.cast("string"), "-")
        return _replace_matches(
            match,
            "[0-9]+",
            F.array(*(parts["ymd".index(field)] for field in field_order)),
        )

    return PiiFormat(
        "date", pattern, read, write, lambda match: parse_date(match).isNotNull()
    )


def _email_format() -> PiiFormat:
    """Build the format for emails, keeping digit positions, letter case and the top-level domain."""
    char_pattern = r"[A-Za-z0-9](?=.*\.)"

    def alphabet_offset(char: Column) -> Column:
        return F.when(char <= "9", 0).when(char <= "Z", 10).otherwise(36)

    def encode_char(char: Column) -> Column:
        value = F.position(char, F.lit(_ALPHABET)) - 1 - alphabet_offset(char)
        return _symbol(value, F.when(char <= "9", 10).otherwise(26))

    def decode_char(char: Column, value: Column) -> Column:
        return F.substr(F.lit(_ALPHABET), alphabet_offset(char) + value + 1, F.lit(1))

    return PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        lambda match: F.transform(_extract_matches(match, char_pattern), encode_char),
        lambda match, values: _replace_matches(
            match,
            char_pattern,
            F.zip_with(_extract_matches(match, char_pattern), values, decode_char),
        ),
    )


PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _north_american_phone_format(),
    _international_phone_format(),
    _ip_address_format(),
    _date_format(r"(?:19|20)\d\d[/-]\d\d[/-]\d\d", "ymd"),
    _date_format(r"(?:0\d|1[0-2])/\d\d/(?:19|20)\d\d", "mdy"),
    _date_format(r"\d\d\.\d\d\.(?:19|20)\d\d", "dmy"),
)


def pseudonymise(
    docs_df: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms and record the replacement count in `n_pseudonyms`.

    Only standalone values are replaced: digits within a longer word or a decimal number are left
    unchanged, as are values that fail validation. If several formats match, the first in `formats`
    takes precedence. As with any permutation, a value may occasionally map to itself. A hash of
    `key` appears in the query plan, so protect plans and event logs as you would the key.

    Rows are processed independently and without a shuffle, regardless of their length or number.
    Null and empty texts are returned unchanged with a count of 0. Other columns pass through,
    except that an existing `n_pseudonyms` column is overwritten.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    secret = hashlib.sha256(key.encode()).hexdigest()
    combined_pattern = "|".join(fmt.pattern for fmt in formats)
    pattern = rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{combined_pattern})(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))"
    text = F.col("text")

    def replace_pii(matches: Column) -> Column:
        def build_result(pseudonyms: Column) -> Column:
            replacements = F.zip_with(
                pseudonyms, matches, lambda new, old: F.coalesce(new, old)
            )
            count = F.array_size(F.array_compact(pseudonyms))
            return F.struct(
                _replace_matches(text, pattern, replacements).alias("text"),
                count.alias("count"),
            )

        pseudonyms = F.transform(
            matches, lambda match: _pseudonymise_match(match, secret, formats)
        )
        return F.when(F.array_size(matches) > 0, _bind_once(pseudonyms, build_result))

    pseudonymised = F.when(
        text.rlike("[0-9@]"), _bind_once(_extract_matches(text, pattern), replace_pii)
    )
    unchanged = F.struct(text, F.lit(0).alias("count"))
    result_df = docs_df.withColumn("n_pseudonyms", F.coalesce(pseudonymised, unchanged))
    result_col = F.col("n_pseudonyms")
    return result_df.withColumns(
        {"text": result_col["text"], "n_pseudonyms": result_col["count"]}
    )


def feistel_encrypt(symbols: Column, secret: str, tweak: Column) -> Column:
    """Encrypt an array of (`value`, `radix`) symbols and return the encrypted values.

    The symbols at even and odd indices form the two Feistel halves. Each round adds a keyed
    SHA-256 of one half to the other. Rounds are invertible, so distinct inputs never collide.
    """

    def apply_round(values: Column, round_num: Column) -> Column:
        fixed_half = F.filter(values, lambda _, i: (i + round_num) % 2 == 1)
        message = (
            tweak,
            symbols["radix"].cast("string"),
            round_num,
            fixed_half.cast("string"),
        )

        def shift_symbol(seed: Column, value: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index), 256)
            offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = ((value + offset) % F.get(symbols, index)["radix"]).cast("int")
            return F.when((index + round_num) % 2 == 0, shifted).otherwise(value)

        return _bind_once(
            F.sha2(F.concat_ws("|", F.lit(secret), *message), 256),
            lambda seed: F.transform(
                values, lambda value, i: shift_symbol(seed, value, i)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), symbols["value"], apply_round
    )


def _pseudonymise_match(
    match: Column, secret: str, formats: Sequence[PiiFormat]
) -> Column:
    """Return the pseudonym for `match`, or null if it is not valid in any format."""

    def build_pseudonym(format_index: Column) -> Column:
        def dispatch(func: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(F.when(format_index == i, func(fmt)) for i, fmt in enumerate(formats))
            )

        kind = dispatch(lambda fmt: F.lit(fmt.kind))
        symbols = dispatch(lambda fmt: fmt.read(match))
        encrypted = _bind_once(symbols, lambda x: feistel_encrypt(x, secret, kind))
        return _bind_once(
            encrypted, lambda x: dispatch(lambda fmt: fmt.write(match, x))
        )

    candidate_indices = (
        F.when(match.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.valid(match), i))
        for i, fmt in enumerate(formats)
    )
    return _bind_once(F.coalesce(*candidate_indices), build_pseudonym)
