"""Brazilian tax ids: CPF for individuals, CNPJ for companies. Check digits are not validated."""

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, when

from tallyhouse import rules
from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.text import empty_if_null


def normalize_tax_id(tax_id: ColumnOrName) -> Column:
    """Strip non-digits from a tax id, preserving leading zeros. Null becomes an empty string."""
    return regexp_replace(empty_if_null(tax_id), "[^0-9]+", "")


def taxpayer_type(digits: ColumnOrName) -> Column:
    """Classify ids longer than a CPF as CNPJ, and all others, including empty ids, as CPF."""
    is_company = length(digits) > rules.TAX_ID_DIGITS[rules.PERSON]
    return when(is_company, rules.COMPANY).otherwise(rules.PERSON)


def has_valid_tax_id_length(digits: ColumnOrName) -> Column:
    """Check whether the id has exactly the length of a CPF or a CNPJ."""
    return length(digits).isin(*rules.TAX_ID_DIGITS.values())
