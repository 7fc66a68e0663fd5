"""Parsing of landed bronze elements (one JSON object per bar).

Bronze is dirty: prices may be ``NaN``, ``null`` or a string such as ``"x"``,
the volume may be ``4.0``, the date may be ``"bad"`` or ``YYYY/MM/DD``, keys may
be missing and extra keys may appear. Parsing is permissive and field by field:
a bad field becomes NULL and never spoils the rest of the element.

Rules:

* ``Date``: only ``YYYY-MM-DD`` text of a real calendar date, else NULL. It is
  read as text and converted here, so no lenient date parser and no ``date=``
  folder can supply it.
* prices, ``Dividends``, ``Stock Splits``: numbers; the bare ``NaN`` token gives
  NaN; strings (a quoted ``"NaN"`` included) and nulls give NULL.
* ``Volume``: integer tokens only; ``4.0`` or ``"100"`` give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_FIELDS = ("Open", "High", "Low", "Close")
SPLITS_KEY = "Stock Splits"

# The fixed eight-field bronze read schema. Date is declared as text and
# converted by strict_date, so only the exact YYYY-MM-DD form is accepted.
BRONZE_READ_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField(SPLITS_KEY, T.DoubleType()),
    ]
)

# Columns of a parsed element, in order.
BAR_FIELDS = ("Date", "Open", "High", "Low", "Close", "Volume")
ELEMENT_FIELDS = BAR_FIELDS + ("Dividends", "Stock_Splits")

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text) -> Column:
    """DATE from ``YYYY-MM-DD`` text of a real date; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def _quoted_value(payload: Column, key: str) -> Column:
    # True when the key's value in the JSON text is a string literal.
    return payload.rlike('"' + key + r'"\s*:\s*"')


def json_number(parsed: Column, payload: Column | None, key: str) -> Column:
    """A number as parsed from ``payload``'s field ``key``, by the rules above."""
    # The JSON reader maps the strings "NaN" and "Infinity" to numbers; only the
    # bare tokens are numbers here, so a non-finite value read from a quoted
    # string becomes NULL. The text check runs only for non-finite values.
    if payload is None:
        return parsed
    non_finite = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    return F.when(non_finite & _quoted_value(payload, key), F.lit(None).cast("double")).otherwise(parsed)


# Passing the reader's option explicitly keeps the optimizer from splitting one
# parse into a separate single-field parse per extracted field.
_JSON_OPTIONS = {"allowNonNumericNumbers": "true"}


def raw_element(payload) -> Column:
    """The payload parsed once with ``BRONZE_READ_SCHEMA``, before typing.
    Project it as its own column, then type it with ``typed_fields``."""
    return F.from_json(_col(payload), BRONZE_READ_SCHEMA, _JSON_OPTIONS)


def typed_fields(raw, payload) -> list[Column]:
    """The eight parsed fields (``ELEMENT_FIELDS``) from ``raw_element``."""
    return _typed_fields(_col(raw), _col(payload))


def parse_element(payload) -> Column:
    """Struct of the eight parsed fields (``ELEMENT_FIELDS``) of one payload."""
    p = _col(payload)
    return F.struct(*_typed_fields(raw_element(p), p))


def typed_element(raw: Column) -> Column:
    """Struct of ``ELEMENT_FIELDS`` from a struct read with
    ``BRONZE_READ_SCHEMA`` (JSON files, where the text is not kept)."""
    return F.struct(*_typed_fields(raw, None))


def _typed_fields(raw: Column, payload: Column | None) -> list[Column]:
    fields = [strict_date(raw["Date"]).alias("Date")]
    fields += [json_number(raw[k], payload, k).alias(k) for k in PRICE_FIELDS]
    fields.append(raw["Volume"].alias("Volume"))
    fields.append(json_number(raw["Dividends"], payload, "Dividends").alias("Dividends"))
    fields.append(json_number(raw[SPLITS_KEY], payload, SPLITS_KEY).alias("Stock_Splits"))
    return fields


def bad_fields(element) -> Column:
    """Names of the unusable fields of a parsed element (``parse_element``), in
    the order Date, Open, High, Low, Close, Volume; empty when it is sound.

    A field is bad when its key is missing, its value is null, or it is not of
    its type: Date must be ``YYYY-MM-DD`` text of a real date; prices must be
    numbers and not NaN; Volume must be an integer token.
    """
    e = _col(element)
    checks = [F.when(e["Date"].isNull(), F.lit("Date"))]
    for k in PRICE_FIELDS:
        checks.append(F.when(e[k].isNull() | F.isnan(e[k]), F.lit(k)))
    checks.append(F.when(e["Volume"].isNull(), F.lit("Volume")))
    return F.array_compact(F.array(*checks))
