"""Format-preserving pseudonymization of PII using only built-in Spark functions.

Each value is encoded as an array of mixed-radix digits (cells) representing its characters, IP octets
or day offset. A keyed Feistel network encrypts the array, and the result is rendered in the original
format with recomputed check digits. The mapping is deterministic across documents and collision-free,
and no lookup table is ever built or shuffled.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    date_format,
    expr,
    floor,
    format_string,
    get,
    instr,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    when,
    xxhash64,
    zip_with,
)

from tabwright.llm.frames import let, with_struct_fields

ROUNDS = 10
# Characters are replaced within their own alphabet. A separate a-f alphabet keeps hex secrets valid hex.
DIGITS = (string.digits,)
SECRET_ALPHABETS = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
LOWER_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
NAME_ALPHABETS = (string.digits, *LOWER_ALPHABETS, *map(str.upper, LOWER_ALPHABETS))
# The years 1900 to 2099 have 17 x 4,297 days.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4_297)
DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)

# Number boundaries: a match must not be adjacent to a letter or digit, or be part of a decimal or version string.
START = r"(?<![0-9A-Za-z])(?<!\d\.)"
END = r"(?![0-9A-Za-z]|\.\d)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
YEAR = r"(?:19|20)\d\d"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? {0,3}[:=] {0,3}["']?"""
SECRET_PREFIX = r"(?<![0-9A-Za-z])(?:AKIA|gh[pousr]_|sk-|xox[abp]-|Bearer )"


class FormatPreservingCipher(NamedTuple):
    """A keyed permutation of mixed-radix arrays for a single PII type."""

    key: str

    def cells(self, cells: Column, radices: Column) -> Column:
        """Encrypt ``cells`` by alternately shifting even and odd positions by a keyed SHA-256 of the other half."""

        def apply_round(state: Column, round_num: Column, moduli: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 1)
            seed = sha2(
                concat_ws(
                    ":",
                    lit(self.key),
                    *[x.cast("string") for x in (round_num, moduli, fixed_half)],
                ),
                256,
            )

            def shift_cell(digest: Column, cell: Column, i: Column) -> Column:
                shifted = (cell + pmod(xxhash64(digest, i), moduli[i])) % moduli[i]
                return when((i + round_num) % 2 == 0, shifted.cast("int")).otherwise(
                    cell
                )

            return let(
                seed,
                lambda digest: transform(
                    state, lambda cell, i: shift_cell(digest, cell, i)
                ),
            )

        rounds = sequence(lit(1), lit(ROUNDS))
        initial = cells.cast("array<int>")
        return let(
            radices,
            lambda moduli: aggregate(
                rounds, initial, lambda state, r: apply_round(state, r, moduli)
            ),
        )

    def characters(self, value: Column, alphabets: Sequence[str] = DIGITS) -> Column:
        """Encrypt the characters found in ``alphabets``. Others are preserved and do not affect the result."""
        charset = "".join(alphabets)
        starts = accumulate(map(len, alphabets), initial=0)
        offsets = _int_array(
            [start for start, alphabet in zip(starts, alphabets) for _ in alphabet]
        )
        radices = _int_array(
            [len(alphabet) for alphabet in alphabets for _ in alphabet]
        )

        def encrypt(codes: Column) -> Column:
            cells = transform(codes, lambda code: code - offsets[code])
            encrypted = self.cells(cells, transform(codes, lambda code: radices[code]))
            return zip_with(
                codes,
                encrypted,
                lambda code, cell: lit(charset).substr(
                    offsets[code] + cell + 1, lit(1)
                ),
            )

        chars = regexp_extract_all(value, lit(f"[{charset}]"), 0)
        codes = transform(chars, lambda char: instr(lit(charset), char) - 1)
        return _replace_matches(value, f"[{charset}]", let(codes, encrypt))


def _pseudonymize_email(value: Column, cipher: FormatPreservingCipher) -> Column:
    tld = regexp_extract(value, r"\.[^.]+$", 0)
    return concat(
        cipher.characters(regexp_replace(value, r"\.[^.]+$", ""), NAME_ALPHABETS), tld
    )


def _pseudonymize_secret(value: Column, cipher: FormatPreservingCipher) -> Column:
    prefix_pattern = f"^(?:{SECRET_LABEL})?(?:{SECRET_PREFIX})?"
    encrypted = cipher.characters(
        regexp_replace(value, prefix_pattern, ""), SECRET_ALPHABETS
    )
    return concat(regexp_extract(value, prefix_pattern, 0), encrypted)


def _pseudonymize_iban(value: Column, cipher: FormatPreservingCipher) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char < "A", 10).otherwise(100)
            + conv(char, 36, 10).cast("int")
        ) % 97

    def build_iban(account: Column) -> Column:
        chars = regexp_extract_all(
            concat(account, value.substr(1, 2), lit("00")), lit(r"\w"), 0
        )
        check_digits = 98 - aggregate(chars, lit(0), update_mod97)
        return format_string("%s%02d%s", value.substr(1, 2), check_digits, account)

    account = substr(value, lit(5))
    return when(
        build_iban(account) == value, let(cipher.characters(account), build_iban)
    )


def _pseudonymize_card(value: Column, cipher: FormatPreservingCipher) -> Column:
    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        return when(
            i % 2 == 0, _int_array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit]
        ).otherwise(digit)

    def build_card_number(middle_digits: Column) -> Column:
        payload = concat(value.substr(1, 1), middle_digits)
        digits = regexp_extract_all(reverse(payload), lit(r"\d"), 0).cast("array<int>")
        luhn_sum = aggregate(
            transform(digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
        )
        return concat(payload, pmod(-luhn_sum, lit(10)).cast("string"))

    middle_digits = value.substr(lit(2), length(value) - 2)
    return when(
        build_card_number(middle_digits) == value,
        let(cipher.characters(middle_digits), build_card_number),
    )


def _pseudonymize_ssn(value: Column, cipher: FormatPreservingCipher) -> Column:
    def format_ssn(cells: Column) -> Column:
        area_offset = (cells[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", cells[0] + 1 + area_offset, cells[1] + 1, cells[2] + 1
        )

    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    cells = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(cipher.cells(cells, _int_array([898, 99, 9_999])), format_ssn)


def _pseudonymize_ip_address(value: Column, cipher: FormatPreservingCipher) -> Column:
    octets = split(value, r"\.")
    # Start and size of the value ranges for one-, two- and three-digit octets.
    starts = transform(
        octets, lambda octet: _int_array([0, 10, 100])[length(octet) - 1]
    )
    radices = transform(
        octets, lambda octet: _int_array([10, 90, 156])[length(octet) - 1]
    )
    encrypted = cipher.cells(
        zip_with(octets, starts, lambda octet, start: octet.cast("int") - start),
        radices,
    )
    return concat_ws(
        ".",
        zip_with(encrypted, starts, lambda cell, start: (cell + start).cast("string")),
    )


def _pseudonymize_phone(value: Column, cipher: FormatPreservingCipher) -> Column:
    country_code = r"^(?:\+1|1(?=[ .(-])|\+\d\d?)?"
    return concat(
        regexp_extract(value, country_code, 0),
        cipher.characters(regexp_replace(value, country_code, "")),
    )


def _pseudonymize_date(value: Column, cipher: FormatPreservingCipher) -> Column:
    epoch = lit(FIRST_DAY).cast("date")
    radix = DAY_RADICES[1]

    def encrypt_date(parsed_dates: Column) -> Column:
        def format_date(cells: Column) -> Column:
            date = date_add(epoch, cells[0] * radix + cells[1])
            formatted = [
                when(parsed_dates[i].isNotNull(), date_format(date, fmt))
                for i, fmt in enumerate(DATE_LAYOUTS)
            ]
            return coalesce(*formatted)

        days = date_diff(get(array_compact(parsed_dates), 0), epoch)
        return let(
            cipher.cells(
                array(floor(days / radix), days % radix), _int_array(DAY_RADICES)
            ),
            format_date,
        )

    return let(array(*[try_to_date(value, fmt) for fmt in DATE_LAYOUTS]), encrypt_date)


class PiiFormat(NamedTuple):
    """A PII type's detection regex and pseudonymization function, which returns null for invalid values."""

    pattern: str
    rewrite: Callable[[Column, FormatPreservingCipher], Column]


# Every pattern requires a digit or "@". If several match at the same position, the first listed takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@(?:[\p{L}\d-]{1,63}\.){1,9}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "secret": PiiFormat(
        rf"(?:{SECRET_LABEL}|{SECRET_PREFIX}(?=[\w.-]{{16}}))(?=[\w+/.-]{{0,99}}\d)[\w+/.-]{{7,}}\w",
        _pseudonymize_secret,
    ),
    "iban": PiiFormat(
        rf"{START}[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}} \d{{1,4}}){END}",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        rf"{START}(?:[2-6]\d{{12,18}}|[1-9]\d{{3}}(?:[ -]?\d{{4}}){{3}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}){END}",
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(
        rf"{START}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{END}",
        _pseudonymize_ssn,
    ),
    "ipv4": PiiFormat(
        rf"{START}(?:{OCTET}\.){{3}}{OCTET}{END}", _pseudonymize_ip_address
    ),
    "phone": PiiFormat(
        rf"{START}(?:(?:\+1[ .-]?|1[ .-])?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+[1-9](?:[ ()-]{{0,2}}\d){{7,14}}){END}",
        _pseudonymize_phone,
    ),
    "date": PiiFormat(
        rf"{START}(?:{YEAR}[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./]{YEAR}|{MONTH} \d\d?, {YEAR}|\d\d? {MONTH} {YEAR})(?!\d)",
        _pseudonymize_date,
    ),
}


def pseudonymize(
    docs: DataFrame, secret: str, pii_types: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``, an ordered array of each replacement's ``kind`` and ``value``.

    Card numbers must pass the Luhn check, IBANs must have a valid checksum, and dates must be valid and
    between 1900 and 2099; invalid values are left unchanged. Slash-separated dates are parsed month first
    where possible. Separators, case, a card's first digit, country codes, top-level domains and secret
    labels are preserved. As with any permutation, a value maps to itself with probability 1 / domain size.

    Anyone with ``secret``, or the query plan containing the derived keys, can reverse the pseudonyms.
    Rows, including duplicates, are processed independently without a shuffle. Null or empty text is
    unchanged and has no pseudonyms. Other columns are preserved, but an existing ``pseudonyms`` is replaced.
    """
    if not secret or not pii_types:
        raise ValueError("Pseudonyms need a secret and at least one kind of value")
    text = col("text")
    pattern = "|".join(PII_FORMATS[kind].pattern for kind in pii_types)

    def pseudonymize_match(match: Column) -> Column:
        branches = []
        for kind in pii_types:
            cipher = FormatPreservingCipher(
                hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest()
            )
            pseudonym = struct(
                lit(kind).alias("kind"),
                PII_FORMATS[kind].rewrite(match, cipher).alias("value"),
            )
            branches.append(
                when(match.rlike(f"^(?:{PII_FORMATS[kind].pattern})$"), pseudonym)
            )
        return struct(match.alias("found"), coalesce(*branches).alias("pseudonym"))

    def build_result(matches: Column) -> Column:
        replacements = transform(
            matches, lambda match: coalesce(match["pseudonym"]["value"], match["found"])
        )
        return struct(
            when(size(matches) > 0, _replace_matches(text, pattern, replacements))
            .otherwise(text)
            .alias("text"),
            F.filter(
                matches["pseudonym"], lambda pseudonym: pseudonym["value"].isNotNull()
            ).alias("pseudonyms"),
        )

    candidates = regexp_extract_all(
        when(text.rlike(r"[\d@]"), text).otherwise(""), lit(pattern), 0
    )
    return with_struct_fields(
        docs, let(transform(candidates, pseudonymize_match), build_result)
    )


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``values``."""
    return concat_ws(
        "",
        zip_with(
            split(text, pattern), values, lambda part, value: concat_ws("", part, value)
        ),
    )


def _int_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
