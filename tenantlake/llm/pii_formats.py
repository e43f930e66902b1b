"""PII formats: detection patterns, validation, and encoding to and from mixed-radix digits."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    format_string,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tenantlake.functions.columns import first_matching_label
from tenantlake.llm.frames import let

# Characters are replaced within their character class, so hexadecimal stays hexadecimal.
DIGITS = (string.digits,)
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
LETTERS = (*DIGITS, string.ascii_lowercase, string.ascii_uppercase)
TOKEN_CHARACTERS = (
    *DIGITS,
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
)

# Only match numbers that aren't part of a longer word or number.
_BEFORE = r"(?<![\p{L}\d]|\d[.-])"
_AFTER = r"(?![\p{L}\d]|[.-]\d)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)


def interleave(segments: Column, values: Column) -> Column:
    """Concatenate n + 1 text ``segments`` with the n ``values`` inserted between them."""
    return array_join(zip_with(segments, values, lambda a, b: concat_ws("", a, b)), "")


@dataclass(frozen=True)
class PiiFormat:
    """A PII type detected by ``pattern``. Characters between ``head`` and ``tail`` are permuted."""

    kind: str
    pattern: str
    classes: tuple[str, ...] = DIGITS
    head: str = ""
    tail: str = ""

    def is_valid(self, value: Column) -> Column:
        """Check any constraints that the regex can't express."""
        return lit(True)

    def read(self, value: Column) -> Column:
        """Encode ``value`` as an array of ``struct<symbol, radix>``, ignoring separators."""

        def encode_char(char: Column) -> Column:
            alphabet = self._class_of(char)
            return _digit_struct(position(char, alphabet) - 1, length(alphabet))

        return transform(self._characters(value), encode_char)

    def write(self, value: Column, symbols: Column) -> Column:
        """Decode ``symbols`` into a string with the same format as ``value``."""
        new_chars = zip_with(
            self._characters(value),
            symbols,
            lambda char, symbol: self._class_of(char).substr(symbol + 1, lit(1)),
        )
        body = interleave(split(self._part(value, 2), self._any_character), new_chars)
        return concat(self._part(value, 1), body, self._part(value, 3))

    @property
    def _any_character(self) -> str:
        return f"[{re.escape(''.join(self.classes))}]"

    def _part(self, value: Column, group_idx: int) -> Column:
        return regexp_extract(value, f"^({self.head})(.*?)({self.tail})$", group_idx)

    def _characters(self, value: Column) -> Column:
        return regexp_extract_all(self._part(value, 2), lit(self._any_character), 0)

    def _class_of(self, char: Column) -> Column:
        return first_matching_label(
            {alphabet: lit(alphabet).contains(char) for alphabet in self.classes}
        )


class CardNumberFormat(PiiFormat):
    """A Luhn-valid card number. The first digit is preserved and the check digit is recomputed."""

    def is_valid(self, value: Column) -> Column:
        return _luhn_sum(value) % 10 == 0

    def write(self, value: Column, symbols: Column) -> Column:
        return let(
            regexp_replace(super().write(value, symbols), r"\d$", ""),
            lambda body: concat(body, pmod(-_luhn_sum(concat(body, lit("0"))), 10)),
        )


class SsnFormat(PiiFormat):
    """A US SSN with area 001 to 899 (excluding 666), group 01 to 99 and serial 0001 to 9999."""

    def read(self, value: Column) -> Column:
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        area -= (area > 666).cast("int")
        return array(
            _digit_struct(area - 1, 898),
            _digit_struct(group - 1, 99),
            _digit_struct(serial - 1, 9999),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        area, group, serial = (symbols[i] + 1 for i in range(3))
        return format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class IPv4Format(PiiFormat):
    """An IPv4 address: four octets from 0 to 255."""

    def read(self, value: Column) -> Column:
        return transform(
            split(value, r"\."), lambda octet: _digit_struct(octet.cast("int"), 256)
        )

    def write(self, value: Column, symbols: Column) -> Column:
        return array_join(symbols.cast("array<string>"), ".")


class DateFormat(PiiFormat):
    """A valid date from 1900 to 2099 (17 * 4297 days), encoded the same way in every format."""

    FIRST_DAY, RADICES = date(1900, 1, 1), (17, 4297)
    LAYOUTS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def read(self, value: Column) -> Column:
        high_radix, low_radix = self.RADICES
        days = datediff(self._day(value), lit(self.FIRST_DAY))
        return array(
            _digit_struct((days / low_radix).cast("int"), high_radix),
            _digit_struct(days % low_radix, low_radix),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        new_date = date_add(
            lit(self.FIRST_DAY), symbols[0] * self.RADICES[1] + symbols[1]
        )
        formats = self.LAYOUTS.items()
        return coalesce(
            *(
                when(value.contains(sep), date_format(new_date, fmt))
                for sep, fmt in formats
            )
        )

    def _day(self, value: Column) -> Column:
        value = regexp_replace(value, r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")
        return regexp_replace(value, r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2").try_cast(
            "date"
        )


def _digit_struct(symbol: Column, radix: Column | int) -> Column:
    return struct(symbol.alias("symbol"), lit(radix).alias("radix"))


def _luhn_sum(number: Column) -> Column:
    digits = reverse(regexp_extract_all(number, lit(r"\d"), 0))
    doubled = transform(
        digits,
        lambda d, i: when(
            i % 2 == 1, translate(d, string.digits, "0246813579")
        ).otherwise(d),
    )
    return aggregate(doubled, lit(0), lambda acc, digit: acc + digit.cast("int"))


def _build_number_pattern(*patterns: str) -> str:
    return rf"(?=[\d(+]){_BEFORE}(?:{'|'.join(patterns)}){_AFTER}"


# Order matters: if two patterns match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        (*LETTERS, ACCENTED + "ßÿ", ACCENTED.upper()),
        tail=r"\.[A-Za-z]+",
    ),
    PiiFormat(
        "secret",
        rf"\bAKIA[0-9A-Z]{{16}}\b|{_SECRET_ASSIGNMENT_PATTERN}(?=[A-Za-z_+/-]{{0,255}}\d)[\w+/-]{{8,256}}",
        TOKEN_CHARACTERS,
        head=f"AKIA|{_SECRET_ASSIGNMENT_PATTERN}",
    ),
    CardNumberFormat(
        "card",
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        head=r"\d",
        tail=r"\d",
    ),
    SsnFormat(
        "ssn", _build_number_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
    ),
    DateFormat(
        "date",
        rf"(?=\d){_BEFORE}(?:(?:19|20)\d\d-\d\d-\d\d|(?:\d\d\.\d\d\.|\d\d/\d\d/)(?:19|20)\d\d)"
        rf"(?:(?=T\d)|{_AFTER})",
    ),
    IPv4Format(
        "ip", _build_number_pattern(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}")
    ),
    PiiFormat(
        "phone",
        _build_number_pattern(
            r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"\+[1-9](?:[ -]?\d){7,14}",
        ),
        head=r"\+1|1-|\+\d\d|",
    ),
)
