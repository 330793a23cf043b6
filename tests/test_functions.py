import random
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallyhouse import periods
from tallyhouse.functions import dates, money, taxpayer, text
from tallyhouse.operators.columns import create_literal_df
from tallyhouse.plans.ledger.entries import account, city_name


@pytest.fixture
def check(spark):
    """Assert that a column function maps each given value to its expected result."""

    def assert_cases(column_fn, cases: dict, dtype="string"):
        df = create_literal_df(spark, zip(cases), f"value {dtype}").repartition(1)
        assert dict(df.select("value", column_fn("value")).collect()) == cases

    return assert_cases


def test_whitespace_case_and_accent_normalization(check):
    raw_text = "\t São\u00a0 Tomé\u2003\n"
    check(text.tidy, {raw_text: "São Tomé", None: "", "a\u200bb": "a\u200bb"})
    check(text.label, {raw_text: "SÃO TOMÉ", None: ""})
    check(text.folded, {raw_text: "SAO TOME", "Sa\u0303o-João": "SAO-JOAO", None: ""})


def test_strip_accents_uses_nfkd_normalization(check):
    def expected(value):
        decomposed = unicodedata.normalize("NFKD", value)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    values = [*map(chr, range(0xA0, 0x250)), "ﬁ½™", "한글", "Ελλάδα", "𝐀😀", "null"]
    check(text.strip_accents, {value: expected(value) for value in values})


def test_alphanumeric_names(check):
    cases = {
        "Vila-Açu 2º!": "VILAACU 2O",
        " a - b ": "A B",
        "Straße": "STRAE",
        "!": "",
        None: None,
    }
    check(text.alphanumeric, cases)
    check(lambda value: text.alphanumeric(text.alphanumeric(value)), cases)


def test_account_strips_one_float_suffix_before_normalizing_whitespace(check):
    cases = {
        "507.0": "507",
        "3.0.0": "3.0",
        "507.0 ": "507.0",
        "507.0\n": "507.0",
        None: "",
    }
    check(account, cases)


def test_city_aliases_replace_whole_names_only(check):
    cases = {
        " São  Paulo regional": "TAUBATE",
        "Sapucaí Mirim": "SAPUCAI-MIRIM",
        "Betim Regional": "BETIM",
        "Nova Betim Regional": "NOVA BETIM REGIONAL",
    }
    check(city_name, cases)


def test_contains_any_matches_substrings_case_insensitively(check):
    cases = {"Webmaster": True, "x rBc": True, "Ana": False, None: False}
    check(lambda value: text.contains_any(value, ["MASTER", "RBC"]), cases)


def test_unknown_category_falls_back_to_default(check):
    cases = {" cnpj ": "CNPJ", "outro": "CPF", None: "CPF"}
    check(lambda value: text.normalize_category(value, ["CPF", "CNPJ"], "CPF"), cases)


def test_taxpayer_type_counts_ascii_digits(check):
    cases = {
        None: "CPF",
        "": "CPF",
        "1" * 11: "CPF",
        "1." * 12: "CNPJ",
        "١" * 14: "CPF",
    }
    check(lambda value: taxpayer.taxpayer_type(taxpayer.normalize_tax_id(value)), cases)


def test_parse_day_accepts_only_supported_formats(check):
    valid = dict.fromkeys(
        ["2025-03-04", "2025-03-04 23:59:59", "04/03/2025"], date(2025, 3, 4)
    )
    invalid = [
        "2025-02-29",
        "2025-3-4",
        " 2025-03-04",
        "2025-03-04\n",
        "2025-03-04 24:00:00",
    ]
    invalid += ["2025-03-04T10:00:00", "31/04/2025", "0000-01-01", "45730", "", None]
    check(
        dates.parse_day,
        valid | {"29/02/2024": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_calendar_keys_and_date_parts(check):
    in_range = {date(2022, 1, 1): 20220101, date(2026, 12, 31): 20261231}
    out_of_range = dict.fromkeys([date(2021, 12, 31), date(2027, 1, 1), None])
    check(dates.calendar_key, in_range | out_of_range, "date")
    check(dates.key_month, {20251231: date(2025, 12, 1), None: None}, "bigint")
    month_names = {date(2025, 3, 4): "Março", None: None}
    check(lambda day: dates.date_parts(day)["nome_mes"], month_names, "date")


def test_parse_amount_accepts_only_plain_decimals_and_rounds_half_up(check):
    valid = {
        "007": "7",
        "-0.005": "-0.01",
        "1.00499999999999999999999999999999999999999": "1",
    }
    invalid = [
        "999999999999.995",
        "1e3",
        "1d",
        "NaN",
        "+1",
        ".5",
        "1.",
        "1,5",
        " 1",
        "1\n",
        "",
        None,
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(money.parse_amount, expected)


def test_prorating_rounds_exactly_once(spark):
    rng = random.Random(1)
    cases = [
        (1, 1, 2),
        (-1, 1, 2),
        (1, 10**9 - 1, 2 * 10**9),
        (10**17 + 1, 10**15, 2 * 10**15),
    ]
    cases += [
        (rng.randint(-(10**9), 10**9), rng.randint(0, 999), 1000) for _ in range(200)
    ]
    amounts = [[Decimal(cents).scaleb(-2) for cents in case] for case in cases]
    df = create_literal_df(
        spark, amounts, ", ".join(f"{name} {money.TOTAL_TYPE}" for name in "abc")
    )
    for a, b, c, share in df.withColumn(
        "share", money.prorate(*map(col, "abc"))
    ).collect():
        cents = Fraction(a) * Fraction(b) / Fraction(c) * 100
        assert abs(share) * 100 == int(abs(cents) + Fraction(1, 2))
        assert share * a >= 0


@pytest.mark.parametrize(
    "written", ["2025-02-30", "20251231", "31/12/2025", "2025-1-5", ""]
)
def test_invalid_date_parameters_are_rejected(written):
    with pytest.raises(ValueError):
        periods.as_day(written)


def test_month_arithmetic_crosses_years():
    assert periods.add_months(date(2025, 12, 15), 1) == date(2026, 1, 1)
    assert periods.add_months(date(2025, 1, 31), -13) == date(2023, 12, 1)
    assert periods.months_between(date(2024, 12, 31), date(2025, 1, 1)) == 1
