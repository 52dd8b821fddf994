"""Normalize order IDs, state codes and payment methods. The report itself uses exact string comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    trim,
    upper,
    when,
)

from tillsift.schemas import PAYMENT_METHODS

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÇ"
_UNACCENTED = "AAAAEEIOOOUC"


def normalize_order_id(order_id: Column) -> Column:
    """Remove spaces and hyphens from the ID and lowercase its ASCII letters."""
    stripped = replace(replace(order_id, lit("-")), lit(" "))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(order_id) == length(order_id)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def normalize_state_code(raw_state: Column) -> Column:
    """Normalize a value such as ` sp` to two uppercase letters, or return null if it has any other format."""
    return regexp_substr(upper(trim(raw_state)), lit(r"\A[A-Z]{2}\z"))


def normalize_payment_method(raw_method: Column) -> Column:
    """The declared method that a spelling such as `Pix ` or `Cartão de crédito` means.

    The whole text has to match, apart from case, accents, separators and the word "de". Any other method, such
    as `CARTAO_DEBITO`, stays as it is, and so does null.
    """
    uppercased = upper(
        translate(raw_method, _ACCENTED + _ACCENTED.lower(), _UNACCENTED * 2)
    )
    words = regexp_replace(
        regexp_replace(uppercased, r"\p{M}", ""), r"[\s_-]+(DE[\s_-]+)?", " "
    )
    normalized = replace(trim(words), lit(" "), lit("_"))
    is_variant = ~raw_method.isin(*PAYMENT_METHODS) & normalized.isin(*PAYMENT_METHODS)
    return when(is_variant, normalized).otherwise(raw_method)
