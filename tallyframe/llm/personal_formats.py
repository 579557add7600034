"""PII formats: the pattern, validation rule and format-preserving permutation for each kind of personal data.

Every permutation is a bijection on the valid values of its format. Separators are preserved and do not affect the
result, so a number maps to the same digits regardless of punctuation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    char,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    element_at,
    floor,
    format_string,
    isnotnull,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tallyframe.functions.columns import nested_literal
from tallyframe.llm.feistel import FeistelCipher
from tallyframe.llm.frames import let

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# The 73,049 days from FIRST_DAY to LAST_DAY, factored into two radices.
DAY_RADICES = (17, 4297)
# The dd/MM days of a non-leap year, starting at 13/01, that cannot be parsed as MM/dd.
UNAMBIGUOUS_DAYS = [
    f"{day:%d/%m}" for n in range(365) if (day := FIRST_DAY + timedelta(n)).day > 12
]
# The 49 leap years from 1904 to 2096, factored into two radices.
FIRST_LEAP_YEAR, LEAP_RADIX = 1904, 7
# Social security numbers: areas 1 to 899 excluding 666, groups 1 to 99, serials 1 to 9999.
SSN_RADICES = (898, 99, 9999)
UNUSED_SSN_AREA = 666


@dataclass(frozen=True)
class PiiFormat:
    """A regex `pattern` without capturing groups, plus functions to validate and permute its matches."""

    kind: str
    pattern: str
    permuted: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = isnotnull


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of `separators` and `values` into one string, starting with a separator."""
    return concat_ws(
        "",
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
    )


def _fields(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return _fields(value, pattern).cast("array<int>")


def _permute_digits(value: Column, pattern: str, permute: FeistelCipher) -> Column:
    """Permute the individual digits matched by `pattern`."""
    digits = _extract_integers(value, pattern)
    return interleave(
        split(value, pattern), permute(digits, array_repeat(lit(10), size(digits)))
    )


def _luhn_check_digit(card: Column) -> Column:
    """Compute the expected Luhn check digit of a card number."""
    payload = reverse(_extract_integers(card, r"\d(?!$)"))
    terms = transform(
        payload,
        lambda d, index: when((index % 2 == 1) | (d == 9), d).otherwise(2 * d % 9),
    )
    return pmod(
        -aggregate(terms, lit(0), lambda total, term: total + term), lit(10)
    ).cast("string")


def _permute_card_number(value: Column, permute: FeistelCipher) -> Column:
    """Permute a card number and recompute its check digit, preserving the first digit, which identifies the network."""
    permuted = _permute_digits(value, r"(?!^)\d(?!$)", permute)
    return let(
        permuted, lambda card: overlay(card, _luhn_check_digit(card), length(card))
    )


def _iban_check_digits(iban: Column) -> Column:
    """Compute the two expected mod-97 check digits of an IBAN."""
    rearranged = concat(substr(iban, lit(5)), substring(iban, 1, 2), lit("00"))
    values = transform(
        _fields(rearranged, r"\w"),
        lambda character: conv(character, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _permute_iban(value: Column, permute: FeistelCipher) -> Column:
    """Permute an IBAN and recompute its check digits, preserving the country code and any letters."""
    return let(
        _permute_digits(value, r"(?<=.{4})\d", permute),
        lambda iban: overlay(iban, _iban_check_digits(iban), 3),
    )


def _permute_in_ranges(
    value: Column, pattern: str, minima: Column, radices: Column, permute: FeistelCipher
) -> Column:
    offsets = permute(
        zip_with(
            _extract_integers(value, pattern),
            minima,
            lambda number, minimum: number - minimum,
        ),
        radices,
    )
    return interleave(
        split(value, pattern),
        zip_with(offsets, minima, lambda offset, minimum: offset + minimum),
    )


def _permute_nanp_phone(value: Column, permute: FeistelCipher) -> Column:
    """Permute the last ten digits. A valid area code or exchange (starting with 2 to 9) remains valid."""
    pattern = r"\d(?!(?:\D*\d){10})"
    radices = transform(
        _extract_integers(value, pattern),
        lambda digit, index: when(~index.isin(0, 3), 10)
        .when(digit < 2, 2)
        .otherwise(8),
    )
    minima = transform(radices, lambda radix: when(radix == 8, 2).otherwise(0))
    return _permute_in_ranges(value, pattern, minima, radices, permute)


def _is_valid_phone(value: Column) -> Column:
    """Check that the number has either a `+` country code or a valid area code and exchange."""
    return value.rlike(r"^\+|[2-9]\d\d\D+[2-9]\d\d\D\d{4}$")


def _permute_international_phone(value: Column, permute: FeistelCipher) -> Column:
    """Permute a phone number, preserving the first two digits, which identify the country or region."""
    return _permute_digits(value, r"(?<=\d\D{0,2}\d\D{0,2})\d", permute)


def _permute_ipv4_address(value: Column, permute: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    widths = transform(_fields(value, r"\d+"), lambda octet: length(octet))
    minima = transform(widths, lambda width: element_at(lit([0, 10, 100]), width))
    radices = transform(widths, lambda width: element_at(lit([10, 90, 156]), width))
    return _permute_in_ranges(value, r"\d+", minima, radices, permute)


def _permute_ssn(value: Column, permute: FeistelCipher) -> Column:
    area, group, serial = (
        _extract_integers(value, r"\d+")[index] for index in range(3)
    )
    ranks = array(
        area - 1 - (area > UNUSED_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(new_ranks: Column) -> Column:
        new_area = new_ranks[0] + 1 + (new_ranks[0] + 1 >= UNUSED_SSN_AREA).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, new_ranks[1] + 1, new_ranks[2] + 1
        )

    return let(permute(ranks, lit(list(SSN_RADICES))), format_ssn)


def _parse_date(value: Column, layout: str) -> Column:
    parts = (
        substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    return concat_ws("-", *parts).try_cast("date")


def _permute_date(value: Column, permute: FeistelCipher, layout: str) -> Column:
    day_offset = date_diff(_parse_date(value, layout), lit(FIRST_DAY))
    radix = DAY_RADICES[1]
    permuted = permute(
        array(floor(day_offset / radix), day_offset % radix), lit(list(DAY_RADICES))
    )
    new_date = let(
        permuted,
        lambda symbols: date_add(lit(FIRST_DAY), symbols[0] * radix + symbols[1]),
    )
    replacement = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
    return regexp_replace(new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", replacement)


def _permute_day_first_date(value: Column, permute: FeistelCipher) -> Column:
    """Permute a date like 25/12/2020 to another that cannot be parsed month-first. Leap days map to leap days."""
    days = nested_literal(UNAMBIGUOUS_DAYS, "array<string>")
    day = substring(value, 1, 5)
    year = _extract_integers(value, r"\d{4}")[0]
    is_leap_day = day == "29/02"
    leap_index = floor((year - FIRST_LEAP_YEAR) / 4)
    leap_symbols = array(floor(leap_index / LEAP_RADIX), leap_index % LEAP_RADIX)
    regular_symbols = array(year - FIRST_DAY.year, array_position(days, day) - 1)
    symbols = when(is_leap_day, leap_symbols).otherwise(regular_symbols)
    regular_radices = lit([LAST_DAY.year - FIRST_DAY.year + 1, len(UNAMBIGUOUS_DAYS)])

    def format_date(permuted: Column) -> Column:
        leap_day = concat_ws(
            "/", day, FIRST_LEAP_YEAR + 4 * (permuted[0] * LEAP_RADIX + permuted[1])
        )
        return when(is_leap_day, leap_day).otherwise(
            concat_ws("/", days[permuted[1]], FIRST_DAY.year + permuted[0])
        )

    return let(
        permute(
            symbols, when(is_leap_day, lit([LEAP_RADIX] * 2)).otherwise(regular_radices)
        ),
        format_date,
    )


def _build_date_format(
    layout: str, permuted: Callable[[Column, FeistelCipher], Column] | None = None
) -> PiiFormat:
    pattern = "".join(
        r"\d" if character.isalpha() else f"[{character}]" for character in layout
    )
    permuted = permuted or partial(_permute_date, layout=layout)
    return PiiFormat(
        "date",
        pattern,
        permuted,
        lambda value: _parse_date(value, layout).between(FIRST_DAY, LAST_DAY),
    )


def _permute_characters(
    value: Column, pattern: str, n_letters: int, permute: FeistelCipher
) -> Column:
    """Permute matched digits to digits, and matched letters to one of the first `n_letters`, preserving case."""
    characters = _fields(value, pattern)
    ascii_bases = transform(
        characters,
        lambda c: when(c >= "a", ord("a")).when(c >= "A", ord("A")).otherwise(ord("0")),
    )
    radices = transform(characters, lambda c: when(c >= "A", n_letters).otherwise(10))
    offsets = permute(
        zip_with(characters, ascii_bases, lambda c, base: F.ascii(c) - base), radices
    )
    return interleave(
        split(value, pattern),
        zip_with(offsets, ascii_bases, lambda offset, base: char(offset + base)),
    )


def _permute_email(value: Column, permute: FeistelCipher) -> Column:
    """Permute an email address, preserving the top-level domain and accented letters."""
    return _permute_characters(value, r"[A-Za-z\d](?=.*\.)", 26, permute)


def _permute_ipv6_address(value: Column, permute: FeistelCipher) -> Column:
    """Permute an IPv6 address, preserving the first digit, which marks it as global unicast."""
    return _permute_characters(value, r"(?!^)\p{XDigit}", 6, permute)


# Order matters: a value is assigned to the first format in which it is valid.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+\-À-ɏ]{0,63}+@(?:[A-Za-z\d\-À-ɏ]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: (?=[A-Z]*\d)[A-Z\d]{4}){0,5}(?: \d{1,3})?)",
        _permute_iban,
        lambda iban: substring(iban, 3, 2) == _iban_check_digits(iban),
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{12,18}|\d{16}|[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _permute_card_number,
        lambda card: right(card, lit(1)) == _luhn_check_digit(card),
    ),
    PiiFormat(
        "phone",
        r"\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _permute_nanp_phone,
        _is_valid_phone,
    ),
    PiiFormat(
        "phone", r"\+[2-9](?:[ .()-]{0,2}\d){7,14}", _permute_international_phone
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _permute_ssn),
    PiiFormat(
        "ip",
        r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}",
        _permute_ipv4_address,
        lambda address: array_max(_extract_integers(address, r"\d+")) <= 255,
    ),
    PiiFormat(
        "ip",
        r"[23]\p{XDigit}{3}(?:(?::\p{XDigit}{1,4}){7}|(?::\p{XDigit}{1,4}){0,5}:(?::\p{XDigit}{1,4}){1,6})",
        _permute_ipv6_address,
        lambda address: regexp_count(address, lit(":")) <= 7,
    ),
    *map(_build_date_format, ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")),
    _build_date_format("dd/MM/yyyy", _permute_day_first_date),
)
