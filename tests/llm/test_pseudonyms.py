"""Tests that pseudonymization is bijective, format-preserving, consistent across documents, and reversible."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv6Address

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyframe.llm.feistel import FeistelCipher
from tallyframe.llm.personal_formats import DAY_RADICES, FIRST_DAY, LAST_DAY
from tallyframe.llm.pseudonyms import pseudonymize, depseudonymize
from tallyframe.llm.queries import document_pseudonyms
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    sorted_rows,
    make_edge_case_documents_df,
)
from tests.support import run_sql_to_pandas, to_pandas


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def passes_iban_check(iban):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


# Maps each value to its PII type and a validator. All addresses and numbers are synthetic.
PII_CASES = {
    "Ann.Lee+7@mail3.example.org": ("email", lambda value: value.endswith(".org")),
    "josé@müller.example": ("email", re.compile(r"(?!jos)...é@.ü(?!ller)").match),
    "4111111111111111": ("card", passes_luhn),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_iban_check),
    "GB82WEST12345698765432": ("iban", passes_iban_check),
    "+1 (202) 555-0143": ("phone", re.compile(r"\+1 \([2-9]\d\d\) [2-9]").match),
    "202.555.0143": ("phone", re.compile(r"[2-9]\d\d\.[2-9]").match),
    "+1 (017) 555-0143": ("phone", re.compile(r"\+1 \([01]").match),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "123-45-6789": ("ssn", re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match),
    "192.0.2.17": (
        "ip",
        lambda value: all(str(int(octet) % 256) == octet for octet in value.split(".")),
    ),
    "2001:db8:85a3:0:0:8A2E:370:7334": ("ip", IPv6Address),
    "2001:db8::ff00:42": ("ip", IPv6Address),
    "25/12/1985": ("date", lambda value: datetime.strptime(value, "%d/%m/%Y").day > 12),
    "2020-02-29": ("date", datetime.fromisoformat),
    "29.02.2020": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "02/29/2020": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
}
PII_LOOKALIKES = (
    "4111111111111112 DE00 3704 0044 0532 0130 00, 256.1.1.1 1.2.3.4.5 010.1.1.1 2021-02-29 1899-12-31 0000-00-00 "
    "29/02/1900 31/04/2020 13/13/2020 2000:13:55:36 2001:1:2:3:4::5:6:7 face::add "
    "666-45-6789 100-200-3000 Version 2.0. id4111111111111111 @handle me@localhost 99999999999999999999999 ٤١١١"
)


def pseudonymize_texts(spark, texts, key="test key"):
    return sorted(
        pseudonymize(make_documents_df(spark, list(enumerate(texts))), key).collect()
    )


def shape(text):
    return re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "0", text)))


def test_feistel_cipher_is_an_invertible_permutation(spark):
    radices = lit([3, 7, 10])
    symbols = expr("array(id % 3, id DIV 3 % 7, id DIV 21)").cast("array<int>")
    encrypted_df = spark.range(210).select(
        symbols.alias("before"),
        FeistelCipher("key", "a")(symbols, radices).alias("after"),
    )
    rows = encrypted_df.withColumn(
        "back", FeistelCipher("key", "a", inverse=True)(col("after"), radices)
    ).collect()
    assert sorted(row.after for row in rows) == sorted(row.before for row in rows)
    assert (
        all(row.back == row.before for row in rows)
        and sum(row.after == row.before for row in rows) < 6
    )


def test_day_radices_cover_date_range():
    assert DAY_RADICES[0] * DAY_RADICES[1] == (LAST_DAY - FIRST_DAY).days + 1


def test_pseudonyms_preserve_format_validity_and_referential_integrity(spark):
    rows = pseudonymize_texts(
        spark,
        [*PII_CASES, f"{LONG_TEXT} ({'), ('.join(PII_CASES)}).", "at 2020-02-29T10:00"],
    )
    pseudonyms = dict(zip(PII_CASES, (row.text for row in rows)))
    for (value, (pii_type, is_valid)), row in zip(PII_CASES.items(), rows):
        assert (
            row.text != value
            and shape(row.text) == shape(value)
            and is_valid(row.text)
            and row.kinds == [pii_type]
        )
    assert rows[
        -2
    ].text == f"{LONG_TEXT} ({'), ('.join(pseudonyms.values())})." and rows[
        -2
    ].n_replaced == len(
        PII_CASES
    )
    assert rows[-1].text == f"at {pseudonyms['2020-02-29']}T10:00"
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["29.02.2020"].split(".")[::-1] == pseudonyms["2020-02-29"].split(
        "-"
    )
    assert re.findall(r"\d{3,}", pseudonyms["+1 (202) 555-0143"]) == pseudonyms[
        "202.555.0143"
    ].split(".")


def test_day_first_and_month_first_dates_round_trip_without_collisions(spark):
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in (1900, 1904, 2000, 2096, 2099)
        for n in range(365)
    ]
    date_strings = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    result = pseudonymize_texts(spark, [" ".join(date_strings)])[0]
    assert result.n_replaced == len(set(result.text.split())) == len(date_strings)
    assert (
        depseudonymize(make_documents_df(spark, [(0, result.text)]), "test key")
        .first()
        .text.split()
        == date_strings
    )


def test_depseudonymize_requires_correct_key(spark):
    text = " and ".join(PII_CASES)
    result_df = pseudonymize(make_documents_df(spark, [(0, text)]), "test key")
    assert (
        depseudonymize(result_df, "test key").first().text
        == text
        != depseudonymize(result_df, "other key").first().text
    )
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize(result_df, "")


def test_pii_lookalikes_and_long_repetitive_texts_are_unchanged(spark):
    texts = [PII_LOOKALIKES, "1." * 50_000, "a." * 50_000 + "@", "+2" * 50_000]
    assert [(row.text, row.n_replaced) for row in pseudonymize_texts(spark, texts)] == [
        (text, 0) for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = pseudonymize(make_edge_case_documents_df(spark), "test key").select(
        "doc_id", "text", "n_replaced", "kinds", "fields"
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (*row, 0, [], "extra") for row in EDGE_CASE_DOCS
    )
    assert pseudonymize_texts(spark, []) == []


def test_document_pseudonyms_replaces_all_pii_and_preserves_other_text(
    spark, medium_dir
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b",
        re.IGNORECASE,
    )
    original_texts = run_sql_to_pandas(
        medium_dir, "FROM documents ORDER BY doc_id"
    ).text
    result = to_pandas(document_pseudonyms(spark, medium_dir), "doc_id")
    assert result.n_replaced.sum() > 50
    for old, new in zip(original_texts, result.text, strict=True):
        assert pii_pattern.split(old) == pii_pattern.split(new)
        assert all(
            (value in new) == (value.isdigit() and not passes_luhn(value))
            for value in pii_pattern.findall(old)
        )
