"""Reading the checkout metadata JSON text.

The text should be an object with ``currency``, ``exchange_rate`` (EUR per unit)
and ``tax_percentage`` (a fraction). Keys come in any order; numbers may arrive
quoted; extra nested objects (a promo, a free-text note) are ignored; some rows
are not JSON at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The three top-level keys read from the metadata text.
METADATA_FIELDS = ("currency", "exchange_rate", "tax_percentage")

_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in METADATA_FIELDS])
#: Spark's reader accepts more than JSON: quotes of the other kind and NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: A decimal number; casts alone would also take "1.5d", "NaN" and "Infinity".
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _elements(text: Column | str, kind: T.DataType) -> Column:
    """The text read as the only element of an array: text after the first value makes it invalid or adds elements."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(kind), _STRICT)


def metadata_text_fields(text: Column | str) -> Column:
    """The three metadata fields as text, parsed once (null fields for invalid JSON)."""
    return F.transform(F.array(_elements(text, _TEXT_SCHEMA)), lambda e: F.when(F.size(e) == 1, F.get(e, F.lit(0))))[0]


def number(text: Column) -> Column:
    """A number written as text, or null."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def typed_metadata_fields(parsed: Column | str) -> list[Column]:
    """currency, exchange_rate and tax_percentage from a :func:`metadata_text_fields` struct.

    A quoted number ("0.19") reads like the number; a boolean, an object or any other text gives null.
    """
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    return [p["currency"].alias("currency"), number(p["exchange_rate"]).alias("exchange_rate"),
            number(p["tax_percentage"]).alias("tax_percentage")]


def metadata_fields(text: Column | str) -> Column:
    """Parse the metadata into a struct of currency, exchange_rate and tax_percentage."""
    return F.struct(*typed_metadata_fields(metadata_text_fields(text)))


def is_json(text: Column | str) -> Column:
    """Whether the text is one JSON value and nothing else; null counts as not."""
    return F.coalesce(F.size(_elements(text, T.StringType())) == 1, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """Whether the text is one JSON object and nothing else; null counts as not."""
    return is_json(text) & F.ltrim(F.col(text) if isinstance(text, str) else text).startswith("{")


def metadata_variant(text: Column | str) -> Column:
    """The metadata as a variant, or null when it is not valid JSON or repeats a key."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)
