"""Format-preserving pseudonymisation of PII: personal identifiers, dates and email local parts.

Only valid values are replaced, and their pseudonyms are valid too: cards pass the Luhn check,
IBANs pass the mod-97 check, and dates are real calendar dates. The mapping is a keyed permutation, so
a value gets the same pseudonym across documents and formats, distinct values never collide, and no
mapping table is stored or shuffled. Anyone with the key can reverse it, so this is not anonymisation.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, size

from pledgecast.llm.batches import Batches, map_batches, split_batches
from pledgecast.llm.feistel import Feistel

MONTHS = "January February March April May June July August September October November December".split()
# Only dates from 1900 through 2099 are replaced.
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid IPv4 octet values, keyed by digit count.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Each character in an email local part is replaced within its alphabet. Other characters are unchanged.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
SUBSCRIBER_DIGITS = 10

_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
# If two patterns match at the same position, the one listed first takes precedence.
PII_PATTERNS = {
    "email": r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){1,6} [0-9]{4}(?: [0-9]{1,3})?)",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    "ipv4": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\+[0-9](?:[ -]?[0-9]){7,14}",
    "date": (
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
        rf"|{_MONTH_PATTERN} [0-9]{{1,2}},? [0-9]{{4}}|[0-9]{{1,2}} {_MONTH_PATTERN} [0-9]{{4}}"
    ),
}
_PII_NAMED_GROUPS = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS.items()
)
# A match must not be part of a longer word or dotted number, but a date may be followed by a time.
_CANDIDATE_PATTERN = re.compile(
    rf"(?<!\w)(?<![0-9]\.)(?:{_PII_NAMED_GROUPS})(?:(?=T[0-9]{{2}}:)|(?!\w|\.[0-9]))"
)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _replace_card(value: str, cipher: Feistel) -> str | None:
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = cipher.permute_digits(digits[:-1], "card")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _replace_iban(value: str, cipher: Feistel) -> str | None:
    def build_iban(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in f"{account}{country}00" if char != " "
        )
        return f"{country}{98 - int(number) % 97:02}{account}"

    country = value[:2]
    account = value[4:]
    digits = _extract_digits(value[4:])
    if not digits or build_iban(account) != value:
        return None
    return build_iban(
        _replace_digits(account, cipher.permute_digits(digits, f"iban {country}"))
    )


def _replace_ssn(value: str, cipher: Feistel) -> str | None:
    def is_valid_ssn(digits: str) -> bool:
        return (
            "000" < digits[:3] < "900"
            and digits[:3] != "666"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )

    digits = _extract_digits(value)
    return (
        _replace_digits(value, cipher.permute_digits(digits, "ssn", is_valid_ssn))
        if is_valid_ssn(digits)
        else None
    )


def _replace_phone(value: str, cipher: Feistel) -> str:
    digits = _extract_digits(value)
    prefix_length = max(len(digits) - SUBSCRIBER_DIGITS, value.count("+"))
    return _replace_digits(
        value,
        digits[:prefix_length] + cipher.permute_digits(digits[prefix_length:], "phone"),
    )


def _replace_ipv4(value: str, cipher: Feistel) -> str | None:
    octets, ranges = zip(
        *((int(octet), OCTET_RANGES[len(octet)]) for octet in value.split("."))
    )
    if not all(octet in valid_range for octet, valid_range in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, ranges, "ipv4")))


def _replace_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise a date. Ambiguous dates are parsed day-first if dotted, otherwise month-first."""

    def format_signature(index: int) -> tuple[bool, ...]:
        # Determines the field widths and whether the day/month order is ambiguous.
        day = date.fromordinal(DATE_ORDINALS[index])
        return day.month < 10, day.day < 10, day.day <= 12

    fields = re.findall(r"\w+", value)
    numbers = [
        MONTHS.index(field) + 1 if field.isalpha() else int(field) for field in fields
    ]
    if len(fields[2]) != 4:
        field_names = ("year", "month", "day")
    elif "." in value or fields[1].isalpha() or numbers[0] > 12:
        field_names = ("day", "month", "year")
    else:
        field_names = ("month", "day", "year")
    try:
        index = DATE_ORDINALS.index(date(**dict(zip(field_names, numbers))).toordinal())
    except ValueError:
        return None
    new_date = date.fromordinal(
        DATE_ORDINALS[
            cipher.permute(
                index,
                len(DATE_ORDINALS),
                "date",
                lambda i: format_signature(i) == format_signature(index),
            )
        ]
    )
    formatted_fields = (
        (
            MONTHS[new_date.month - 1]
            if field.isalpha()
            else f"{getattr(new_date, name):0{len(field)}}"
        )
        for name, field in zip(field_names, fields)
    )
    return re.sub(r"\w+", lambda _: next(formatted_fields), value)


def _replace_email(value: str, cipher: Feistel) -> str | None:
    local_part, domain = value.split("@")
    alphabets = {
        i: alphabet
        for i, char in enumerate(local_part)
        for alphabet in ALPHABETS
        if char in alphabet + alphabet.upper()
    }
    if not alphabets:
        return None
    lowercased = [local_part[i].lower() for i in alphabets]
    chars = list(local_part)
    for i, new_char in zip(
        alphabets,
        cipher.permute_fields(lowercased, [*alphabets.values()], f"@{domain.lower()}"),
    ):
        chars[i] = new_char.upper() if local_part[i].isupper() else new_char
    return f"{''.join(chars)}@{domain}"


_REPLACERS: dict[str, Callable[[str, Feistel], str | None]] = {
    "email": _replace_email,
    "iban": _replace_iban,
    "card": _replace_card,
    "ipv4": _replace_ipv4,
    "ssn": _replace_ssn,
    "phone": _replace_phone,
    "date": _replace_date,
}


def replace_values(
    text: str, cipher: Feistel
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII values replaced, and each one's `(kind, start, end)` span in the output."""
    parts = []
    spans = []
    copy_pos = 0
    search_pos = 0
    output_length = 0
    while match := _CANDIDATE_PATTERN.search(text, search_pos):
        pseudonym = _REPLACERS[match.lastgroup](match[0], cipher)
        if pseudonym is None:
            search_pos = match.start() + 1
            continue
        start = output_length + match.start() - copy_pos
        output_length = start + len(pseudonym)
        parts += [text[copy_pos : match.start()], pseudonym]
        spans.append((match.lastgroup, start, output_length))
        copy_pos = search_pos = match.end()
    return "".join([*parts, text[copy_pos:]]), spans


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise the PII in `documents` (`doc_id`, `text`) without a shuffle.

    Returns `doc_id, text, spans, n_replaced` for each input row. `spans` lists each pseudonym's `kind`
    and its `start` and `end` as zero-based code point offsets. Separators, lengths, email domains and
    IBAN country codes are preserved. `key` is a secret of 16 to 64 bytes.

    Texts are scanned in full regardless of length. Null and empty texts pass through with no spans.
    Duplicate rows and null ids get no special handling, and empty input produces empty output.
    """
    return _replace(documents, Feistel(key))


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise` using the same key.

    PII detection runs again, so a pseudonym that happens to form a valid number with the digits
    immediately before it is not restored.
    """
    return _replace(documents, Feistel(key, inverse=True))


def _replace(documents: DataFrame, cipher: Feistel) -> DataFrame:
    def replace_in_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            candidate_mask = pc.match_substring_regex(
                batch["text"], "[0-9@]"
            ).to_pylist()
            rows = zip(batch["text"].to_pylist(), candidate_mask)
            texts, spans = zip(
                *(
                    replace_values(text, cipher) if is_candidate else (text, [])
                    for text, is_candidate in rows
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    return map_batches(texts, replace_in_batches, schema).withColumn(
        "n_replaced", size("spans")
    )
