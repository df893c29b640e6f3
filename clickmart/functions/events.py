"""Parsing of shop events carried as JSON in topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickmart.schemas import SHOP_EVENT

# The item price when the JSON holds it as a number: its text exactly as
# written (from_json would reformat 5.50 as 5.5).
_RAW_NUMBER_PRICE = r'"item_price"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]'


def value_text(value: Column) -> Column:
    """The record value decoded as UTF-8 text."""
    return value.cast("string")


# Only what the JSON grammar allows: the parser accepts more by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object in valid UTF-8, with
    nothing after it.  An object may repeat a field name; its last value
    counts then, as in most JSON readers."""
    # Followed by an empty object in one list, so that nothing can hide behind it.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<map<string,string>>", _STRICT)
    # ``exists`` names the parsed list, so that it is parsed once.
    alone = F.exists(F.array(listed), lambda items: (F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull()
                     & (F.size(F.get(items, F.lit(1))) == 0))
    return F.coalesce(F.is_valid_utf8(text) & alone, F.lit(False))


# A decimal number; words such as NaN and suffixed literals are no prices.
_DECIMAL = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def price_amount(price: Column) -> Column:
    """The price as a finite number; NULL or other text gives NULL."""
    amount = F.when(price.rlike(_DECIMAL), price.try_cast("double"))
    return F.when(F.abs(amount) < F.lit(float("inf")), amount)


def with_event_fields(records: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns plus the six parsed event fields .

    Fields absent or null in the JSON are NULL, unknown fields are ignored,
    ``item_price`` keeps a quoted value without quotes and a number as
    written, ``timestamp`` is NULL unless it is a whole number.  Text that is
    not a JSON object gives NULL in every field.

    The text is checked and parsed once per record.  It is read as a list
    together with a marker, which comes out only if the text is one whole
    object.  The list goes through a one-element ``inline``, which stops the
    optimizer from parsing again for every field that is read later."""
    text = value_text(F.col(value))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"timestamp":-1}]')), ArrayType(SHOP_EVENT), _STRICT)
    parsed = F.struct(F.when(F.is_valid_utf8(text), listed).alias("_items"),
                      F.regexp_extract(text, _RAW_NUMBER_PRICE, 1).alias("_raw"))
    whole = (F.size("_items") == 2) & (F.get("_items", F.lit(1))["timestamp"] == -1)
    event = F.when(whole, F.get("_items", F.lit(0)))
    staged = records.select(*keep, F.inline(F.array(parsed))).select(*keep, "_raw", event.alias("_event"))
    raw, price = F.col("_raw"), F.col("_event.item_price")
    same_number = F.coalesce(raw.try_cast("double") == price.try_cast("double"), F.lit(False))
    fields = {name: F.col(f"_event.{name}") for name in ("category", "event_type", "item_id")}
    fields["item_price"] = F.when((raw != "") & same_number, raw).otherwise(price)
    fields |= {name: F.col(f"_event.{name}") for name in ("uid", "timestamp")}
    return staged.select(*keep, *[c.alias(name) for name, c in fields.items()])
