"""Parsing of price API payloads.

A response is a JSON object ``{"<coin id>": {"usd": <number>, ...}, ...}``.
Payloads are parsed strictly: single quotes, unquoted names and bare
``NaN``/``Infinity`` tokens make a document unreadable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON reader options that reject what is not standard JSON.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}

# Digits with an optional fraction and exponent; no type suffix, hexadecimal or word.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_TEXT_MAP = "map<string,string>"


def parse_object(text: Column) -> Column:
    """Parse a JSON object into ``map<string,string>``.

    Null when the text is not a JSON object. Nested objects and arrays come
    back as their JSON text, strings without quotes, numbers as their digits.
    """
    return F.from_json(text, _TEXT_MAP, STRICT_JSON)


# White space JSON allows around a document.
_JSON_BLANKS = " \t\n\r"


def parse_document(text: Column) -> Column:
    """Parse a whole stored response that must be exactly one JSON object.

    Like :func:`parse_object`, but text after the object (which the JSON
    reader would ignore) makes the document unreadable, also when it is
    another object: the text is read as the only element of an array. Text
    that could close that array early is read as an object's value as well.
    """
    body = F.btrim(text, F.lit(_JSON_BLANKS))
    shaped = F.startswith(body, F.lit("{")) & F.endswith(body, F.lit("}"))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{_TEXT_MAP}>", STRICT_JSON)
    only = F.get(F.filter(F.array(listed), lambda found: F.size(found) == 1), 0)
    as_value = F.from_json(F.concat(F.lit('{"":'), text, F.lit("}")), _TEXT_MAP, STRICT_JSON)
    return F.when(shaped & (~text.rlike(r"\}\s*\]") | as_value.isNotNull()), F.get(only, 0))


def plain_entries(text: Column) -> Column:
    """Keys and parsed values of a response in which every value is an object and no two keys coincide in lower case.

    Null for any other text, which needs :func:`parse_document`. One pass
    over the text parses the values too, where that one leaves them as text.
    """
    body = F.btrim(text, F.lit(_JSON_BLANKS))
    shaped = F.startswith(body, F.lit("{")) & F.endswith(body, F.lit("}")) & ~F.contains(text, F.lit("]"))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<map<string,{_TEXT_MAP}>>", STRICT_JSON)

    def distinct(found: Column) -> Column:
        keys = F.map_keys(F.get(found, 0))
        return (F.size(found) == 1) & (F.size(keys) > 0) & (F.size(F.array_distinct(F.transform(keys, F.lower))) == F.size(keys))

    only = F.get(F.filter(F.array(F.when(shaped, listed)), distinct), 0)
    return F.map_entries(F.get(only, 0))


def object_entries(text: Column, doc: Column) -> Column:
    """Keys and values of ``doc``, the parsed ``text``; values that are not JSON objects are null or no object's text.

    A string may hold the text of an object. Only documents with a string
    that begins like one are parsed again, with the types of their values.
    """
    entries = F.map_entries(doc)
    typed = F.when(text.rlike(r'"\s*(\{|\\)'), F.map_entries(F.from_json(text, "map<string,variant>", STRICT_JSON)))

    def objects_only(types: Column) -> Column:
        def checked(entry: Column, i: Column) -> Column:
            is_object = F.schema_of_variant(F.get(types, i)["value"]).startswith("OBJECT")
            return F.struct(entry["key"].alias("key"), F.when(is_object, entry["value"]).alias("value"))

        return F.when(types.isNull(), entries).otherwise(F.transform(entries, checked))

    return F.get(F.transform(F.array(typed), objects_only), 0)


def as_number(text: Column) -> Column:
    """A JSON number, or a string holding one, as a double; null otherwise."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_valid_price(price: Column) -> Column:
    """A finite price that is not negative. Null prices are not valid."""
    return (
        price.isNotNull()
        & ~F.isnan(price)
        & (price >= F.lit(0.0))
        & (price < F.lit(float("inf")))
    )
