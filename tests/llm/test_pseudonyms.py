"""Tests for keyed permutations and pseudonymisation. All keys and personal data are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from pledgecast.llm import queries
from pledgecast.llm.feistel import Feistel
from pledgecast.llm.pseudonyms import pseudonymise, replace_values, restore
from tests.llm import corpus
from tests.llm.corpus import documents, random_text
from tests.support import sort_rows, read_records, collect_records, collect_sorted_rows

KEY = b"made up for the tests"
FORWARD = Feistel(KEY)
BACKWARD = Feistel(KEY, inverse=True)
VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555 0143",
        "+44 20 7946 0958",
        "+4930901820",
    ],
    "ipv4": ["192.0.2.17", "203.0.113.255"],
    "date": [
        "1984-02-29",
        "2001/12/05",
        "29.02.1984",
        "3/7/2020",
        "12/11/2020",
        "25/12/1999",
    ],
    "email": ["Jo.Ann_84+x@example.org", "éloïse.7@mail.example.com"],
}


def pseudonymise_text(text):
    return replace_values(text, FORWARD)[0]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.mark.parametrize("bound", [1, 2, 3, 10, 97, 1000])
def test_feistel_is_invertible_permutation_of_any_range(bound):
    permuted = [FORWARD.permute(number, bound, "test") for number in range(bound)]
    assert (
        sorted(permuted)
        == [BACKWARD.permute(value, bound, "test") for value in permuted]
        == list(range(bound))
    )


def test_permutation_depends_on_key_and_tweak():
    settings = [(FORWARD, "a"), (FORWARD, "b"), (Feistel(b"another made-up key"), "a")]
    value_sets = [
        {number, *(cipher.permute(number, 10**6, tweak) for cipher, tweak in settings)}
        for number in range(200)
    ]
    assert all(len(values) == 4 for values in value_sets)
    assert "made up" not in repr(FORWARD)
    with pytest.raises(ValueError, match="a key has"):
        Feistel(b"short")


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in VALUES.items() for value in values],
)
def test_pseudonyms_are_reversible_and_format_preserving(kind, value):
    text = f"🎸 see {value}. Thanks"
    replaced, spans = replace_values(text, FORWARD)
    assert (
        value not in replaced
        and shape(replaced) == shape(text)
        and spans == [(kind, 6, 6 + len(value))]
    )
    assert replace_values(replaced, BACKWARD) == (text, spans)


def test_pseudonyms_pass_type_specific_validation():
    assert passes_luhn(pseudonymise_text(VALUES["card"][0]))
    iban = pseudonymise_text(VALUES["iban"][0])
    assert iban.startswith("DE") and int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    addresses = {
        ipaddress.IPv4Address(pseudonymise_text(f"10.0.200.{octet}"))
        for octet in range(256)
    }
    assert len(addresses) == 256


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_text("4111111111111111")
    assert re.sub(
        r"\D", "", pseudonymise_text("+1 (202) 555-0143")
    ) == "1" + pseudonymise_text("202.555.0143").replace(".", "")
    assert pseudonymise_text("JO.ANN@EXAMPLE.ORG").lower() == pseudonymise_text(
        "jo.ann@example.org"
    )

    date_formats = ["%Y-%m-%dT10:30", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    pseudonyms = []
    for day in (date(1999, 12, 1) + timedelta(days) for days in range(400)):
        (pseudonym,) = {
            datetime.strptime(pseudonymise_text(day.strftime(fmt)), fmt)
            for fmt in date_formats
        }
        pseudonyms.append(pseudonym)
    assert len(set(pseudonyms)) == 400


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 DE89370400440532013001 000-12-3456 666-12-3456",
        "256.1.1.1 01.2.3.4 1.2.3.4.5 version 2.0.",
        "2023-02-29 1492-10-12 13/13/2020 April 31, 2020",
        "0.4111111111111111 x4111111111111111 ４１１１１１１１１１１１１１１１ user@localhost",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert replace_values(text, FORWARD) == (text, [])


def test_adjacent_values_are_detected_separately():
    text = "1234 4111 1111 1111 1111 +1 (202) 555-0143 192.0.2.17 May 5, 1990 a@example.org"
    replaced, spans = replace_values(text, FORWARD)
    assert [kind for kind, *_ in spans] == ["card", "phone", "ipv4", "date", "email"]
    assert (
        " ".join(["1234", *(replaced[start:end] for _, start, end in spans)])
        == replaced
    )


def test_query_pseudonymises_all_valid_values_reversibly(spark, medium_dir, configure):
    configure(queries.PSEUDONYM_KEY_SETTING, KEY.decode())
    originals = {
        row["doc_id"]: row["text"] for row in read_records(medium_dir, "documents")
    }
    pseudonymised_df = queries.pseudonymised_documents(spark, medium_dir)
    n_values = 0
    for row in collect_records(pseudonymised_df):
        values = re.findall(
            r"\b\d{16}\b|\+1 \(\d+\) [\d-]+|\b\d+(?:\.\d+){3}|\S+@\S+",
            originals[row["doc_id"]],
        )
        values = [
            value for value in values if not value.isdigit() or passes_luhn(value)
        ]
        assert row["n_replaced"] == len(values) and not any(
            value in row["text"] for value in values
        )
        assert values or row["text"] == originals[row["doc_id"]]
        n_values += len(values)
    assert (
        n_values > 20
        and dict(
            collect_sorted_rows(restore(pseudonymised_df, KEY).select("doc_id", "text"))
        )
        == originals
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text('long', 100_000)} {'x' * 200_000} {'1' * 200_000} "
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text}192.0.2.17"),
        (4, "192.0.2.17"),
        (4, "192.0.2.17"),
        (None, "192.0.2.17"),
    ]
    result_df = pseudonymise(corpus.with_clashing_columns(documents(spark, rows)), KEY)
    expected = [
        (
            n,
            text and text.replace("192.0.2.17", pseudonymise_text("192.0.2.17")),
            int(bool(text)),
        )
        for n, text in rows
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_replaced")
    ) == sort_rows(expected)
    assert pseudonymise(documents(spark, []), KEY).count() == 0
    assert (
        pseudonymise(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"), KEY)
        .first()
        .text
        == "a�"
    )
