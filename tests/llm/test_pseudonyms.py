"""Tests for consistent, format-preserving pseudonymization. All numbers, dates and addresses are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.feistel import permute
from meterloom.llm.pseudonyms import SECRET_KEY_SETTING, pseudonymize_documents
from meterloom.session import temporary_settings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_documents_df,
)
from tests.support import collect_rows

CARDS = [
    "4111111111111111",
    "4111-1111-1111-1111",
    "4111 1111 1111 1111",
    "3782 822463 10005",
]
INTERNATIONAL_PHONES = ["+33 1 99 00 12 34", "+61 2 5550 4321", "+44 20 7946 0958"]
PHONES = [
    "+1 (202) 555-0143",
    "202-555-0143",
    "+12025550143",
    "1.202.555.0143",
    *INTERNATIONAL_PHONES,
]
IPS = ["192.0.2.44", "203.0.113.255", "010.00.2.099"]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
    "BE68 5390 0754 7034",
]
EMAILS = [
    "jo.doe+7@mail.example.com",
    "JO.DOE+7@MAIL.EXAMPLE.COM",
    "zoé_9@example.org",
    "7.jo@example.com",
]
SSN = "123-45-6789"
DATES = {
    "1987-03-25": "%Y-%m-%d",
    "03/25/1987": "%m/%d/%Y",
    "25/3/1987": "%d/%m/%Y",
    "25.03.1987": "%d.%m.%Y",
    "March 25, 1987": "%B %d, %Y",
    "25 Mar 1987": "%d %b %Y",
}
VALID_PII = [*CARDS, *PHONES, *IPS, *IBANS, *EMAILS, SSN, *DATES]
PII_NEAR_MISSES = [
    *(
        "4111111111111112",
        "x4111111111111111",
        "256.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "666-12-3456",
        "2023-02-29",
    ),
    *(
        "1899-12-31",
        "13/13/2020",
        "DE88370400440532013000",
        "version 2.0, 3 May",
        "1700000000000",
        "@home",
        "+1 2",
    ),
    "4111 1111 1111 1112 1111",
]
TEXTS_WITH_PII = [f"{LONG_TEXT} ({'), ('.join(VALID_PII)}).", "on 1987-03-25T10:00"]
ADJACENT_PII = [
    ("2024", CARDS[2]),
    (CARDS[2], "2024"),
    ("2024", CARDS[1], CARDS[2], "1987-03-25"),
    (CARDS[2], "1987-03-25"),
    ("2001" + " 1000" * 50_000, CARDS[2]),
    (IBANS[3], "100 EUR"),
    (IBANS[3], "1987-03-25"),
    (IBANS[3], CARDS[2]),
]
PII_AFTER_PHONE = [
    (phone, value) for phone in INTERNATIONAL_PHONES for value in VALID_PII
]


@pytest.fixture(scope="module")
def new(spark):
    """Map each input text to its pseudonymized output."""
    texts = [
        *VALID_PII,
        *PII_NEAR_MISSES,
        *EDGE_CASE_TEXTS,
        *TEXTS_WITH_PII,
        *map(" ".join, ADJACENT_PII + PII_AFTER_PHONE),
    ]
    return dict(
        zip(
            texts,
            (
                text
                for _, text in collect_rows(
                    pseudonymize_documents(make_documents_df(spark, texts), "test key")
                )
            ),
        )
    )


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def test_replaces_valid_pii_and_preserves_format(new):
    assert not [value for value in VALID_PII if new[value] == value]
    assert not [value for value in VALID_PII[:-4] if shape(new[value]) != shape(value)]


def test_non_pii_text_is_unchanged(new):
    assert not [
        text for text in (*PII_NEAR_MISSES, *EDGE_CASE_TEXTS) if new[text] != text
    ]


def test_pseudonyms_pass_checksum_and_format_validation(new):
    for card in CARDS:
        luhn_terms = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(extract_digits(new[card])[::-1])
        )
        assert (
            sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
            and new[card][0] == card[0]
        )
    for iban in (new[value].replace(" ", "") for value in IBANS):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(ipaddress.ip_address(new[address]) for address in IPS[:2])
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new[SSN])
    assert new[PHONES[-1]].startswith("+44") and new[EMAILS[0]].endswith(".com")


def test_pseudonyms_are_consistent_across_formats(new):
    assert len({extract_digits(new[card]) for card in CARDS[:3]}) == 1
    assert len({extract_digits(new[phone])[-10:] for phone in PHONES[:4]}) == 1
    assert (
        new[IBANS[0]] == new[IBANS[1]].replace(" ", "")
        and new[EMAILS[0]].upper() == new[EMAILS[1]]
    )
    (pseudonymized_date,) = {
        datetime.strptime(new[text], date_format).date()
        for text, date_format in DATES.items()
    }
    assert date(1900, 1, 1) <= pseudonymized_date <= date(2099, 12, 31)


def test_detects_pii_embedded_in_long_text(new):
    assert (
        new[TEXTS_WITH_PII[0]]
        == f"{LONG_TEXT} ({'), ('.join(new[value] for value in VALID_PII)})."
    )
    assert new[TEXTS_WITH_PII[1]] == f"on {new['1987-03-25']}T10:00"


@pytest.mark.parametrize("parts", ADJACENT_PII)
def test_detects_pii_adjacent_to_other_numbers(new, parts):
    assert new[" ".join(parts)] == " ".join(new.get(part, part) for part in parts)


def test_phone_match_does_not_consume_digits_of_next_value(new):
    assert not [
        parts
        for parts in PII_AFTER_PHONE
        if new[" ".join(parts)] != " ".join(map(new.get, parts))
    ]


def test_day_first_and_month_first_date_pseudonyms_do_not_collide(spark):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(4 * 365 + 1)]
    texts = [f"{day:%m/%d/%Y}" for day in days] + [
        f"{day:%d/%m/%Y}" for day in days if day.day > 12
    ]
    pseudonyms = [
        text
        for _, text in collect_rows(
            pseudonymize_documents(
                make_documents_df(spark, texts), "test key", kinds=["date"]
            )
        )
    ]
    assert len(set(pseudonyms)) == len(texts)
    assert [int(text[:2]) > 12 for text in pseudonyms] == [
        int(text[:2]) > 12 for text in texts
    ]
    assert sum(map(str.__eq__, texts, pseudonyms)) < 5


def test_feistel_network_is_a_keyed_permutation(spark):
    id_col = F.col("id")
    value = F.array(id_col % 7, F.floor(id_col / 7) % 10, F.floor(id_col / 70))
    permuted_cols = (
        permute(value, F.lit([7, 10, 9]), F.lit(key)).alias(key) for key in "ab"
    )
    values, permuted_a, permuted_b = zip(
        *collect_rows(spark.range(630).select(value, *permuted_cols))
    )
    assert sorted(permuted_a) == sorted(permuted_b) == sorted(values)
    assert (
        sum(map(list.__eq__, values, permuted_a)) < 10
        and sum(map(list.__eq__, permuted_a, permuted_b)) < 10
    )


def test_key_is_read_from_config_or_derived_deterministically(spark, new):
    docs = make_documents_df(
        spark, [(None, SSN), (1, SSN), (1, SSN)], **make_conflicting_columns("key", "x")
    )
    with temporary_settings(spark, {SECRET_KEY_SETTING: "test key"}):
        result = pseudonymize_documents(docs, kinds=["ssn"])
        assert collect_rows(result) == [
            (doc_id, new[SSN], "clash", "clash") for doc_id in (None, 1, 1)
        ]
    derived_key_rows = collect_rows(pseudonymize_documents(docs, kinds=["ssn"]), "text")
    assert derived_key_rows == collect_rows(
        pseudonymize_documents(docs.repartition(3), kinds=["ssn"]), "text"
    )
    assert derived_key_rows[0][0] not in (SSN, new[SSN])


def test_plan_has_no_python_udfs_or_shuffles(spark, data_root, capsys):
    pseudonymize_documents(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), "test key"
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_accepts_empty_input_and_rejects_unknown_pii_kind(spark):
    assert pseudonymize_documents(make_documents_df(spark, []), kinds=["ip"]).isEmpty()
    with pytest.raises(InvalidOption):
        pseudonymize_documents(
            make_documents_df(spark, []), "test key", kinds=["shoe size"]
        )
