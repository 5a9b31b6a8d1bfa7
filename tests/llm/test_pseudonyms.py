"""Test that pseudonymization is format-preserving and consistent. All numbers, addresses and secrets are fake."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tabwright.llm.pseudonyms import pseudonymize
from tests.helpers import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PII_SAMPLES = {
    "email": ["jo.doe+7@mail.example.com", "zoë@example.org"],
    "secret": [
        "token = 00ff00ff00ff00ff00ff00ff",
        "API_KEY: abcd1234efgh",
        "ghp_madeUp1madeUp2madeUp3",
    ],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ipv4": ["192.0.2.255", "203.0.113.42"],
    "phone": ["+1 (212) 555-0123", "212.555.0199", "+44 20 7946 0958"],
    "date": ["2020-02-29", "31.12.1999", "07/04/1976", "25/12/1990"],
}


def pseudonymize_texts(spark, texts, secret="first"):
    return [
        text
        for _, text in rows(
            pseudonymize(documents(spark, texts), secret).select("doc_id", "text")
        )
    ]


def shape(value):
    return [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in value
    ]


def test_pseudonyms_preserve_format_and_validity(spark):
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    result = rows(
        pseudonymize(
            documents(spark, [f"see ({value}), then {value}." for _, value in samples]),
            "first",
        )
    )
    for (kind, value), (_, text, [first, second]) in zip(samples, result, strict=True):
        pseudonym, digits = first.value, re.sub(r"\W", "", first.value)
        assert (
            first == second
            and first.kind == kind
            and text == f"see ({pseudonym}), then {pseudonym}."
        )
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if kind == "card":
            assert (
                sum(
                    sum(divmod(int(digit) * (1 + i % 2), 10))
                    for i, digit in enumerate(digits[::-1])
                )
                % 10
                == 0
            )
        if kind == "iban":
            assert (
                int("".join(str(int(char, 36)) for char in digits[4:] + digits[:4]))
                % 97
                == 1
            )
        if kind == "ipv4":
            ipaddress.ip_address(pseudonym)
    assert re.fullmatch("token = [0-9a-f]+", result[2][2][0].value)
    second_pass = pseudonymize(
        documents(spark, [text for _, text, _ in result]), "first"
    )
    assert [[entity.kind for entity in row[2]] for row in rows(second_pass)] == [
        [kind] * 2 for kind, _ in samples
    ]


def test_pseudonyms_are_consistent_across_formats_and_depend_on_secret(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+12125550123",
        "(212) 555-0123",
        "A.B@EXAMPLE.COM",
    ]
    texts += ["a.b@example.com", "1990-03-07", "March 7, 1990"]
    result = pseudonymize_texts(spark, texts)
    normalized = [re.sub(r"^\+1|\W", "", text).lower() for text in result[:6]]
    assert normalized[::2] == normalized[1::2] and datetime.fromisoformat(
        result[6]
    ) == datetime.strptime(result[7], "%B %d, %Y")
    assert not set(result) & set(pseudonymize_texts(spark, texts, "second"))


def test_pseudonyms_permute_value_domain_without_collisions(spark):
    addresses = [".".join(f"{i:04}") for i in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in (*range(0, 73_049, 20), 73_048)
    ]
    new_addresses, new_dates = (
        text.split()
        for text in pseudonymize_texts(spark, [" ".join(addresses), " ".join(dates)])
    )
    assert (
        sorted(new_addresses) == addresses
        and sum(map(str.__eq__, addresses, new_addresses)) < 10
    )
    assert (
        len(set(new_dates)) == len(dates)
        and "1900" < min(new_dates)
        and max(new_dates) < "2100"
    )


def test_clean_texts_and_invalid_values_are_unchanged(spark):
    invalid = [
        "4111111111111112",
        "256.1.1.1",
        "1.2.3.4.5",
        "2021-02-30",
        "666-12-3456",
        "DE00370400440532013000",
    ]
    non_pii = [
        "version 2.0 of 1999",
        "0.4111111111111111",
        "a@b",
        "the token: ordinary",
        "id x4111111111111111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *invalid,
        *non_pii,
        "7" * 200_000,
        "a" * 200_000 + "@",
        generate_text(100_000),
    ]
    result = pseudonymize(
        with_conflicting_columns(documents(spark, texts), "pseudonyms", "found"),
        "first",
    )
    assert rows(result["doc_id", "text", "pseudonyms", "found"]) == [
        (*row, [], "extra") for row in enumerate(texts)
    ]
    assert pseudonymize_texts(spark, []) == []


def test_replaces_adjacent_values_at_end_of_long_text(spark):
    values = [
        "4111111111111111",
        "4012888888881881",
        "+1 (212) 555-0123",
        "192.0.2.17",
        "ab.12@example.com",
    ]
    [(_, text, pseudonyms)] = rows(
        pseudonymize(
            documents(spark, [f"{generate_text(100_000)} {' '.join(values)}!!"]),
            "first",
        )
    )
    assert (
        text
        == f"{generate_text(100_000)} {' '.join(pseudonym.value for pseudonym in pseudonyms)}!!"
    )
    assert not any(value in text for value in values)


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(documents(spark, ["text"]), "")
