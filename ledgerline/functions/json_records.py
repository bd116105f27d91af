"""Column expressions for JSON sales payloads.

A page body or landing file holds one JSON array of sales records.  The
array is parsed once into a VARIANT; elements keep their JSON types, so a
string ``"5"`` is told apart from the number ``5``, and an integer from a
number with a fraction or an exponent.  Everything here is a built-in
expression that runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed sales record: field name and required JSON type, in schema order.
SALE_FIELDS = ("client", "purchase_date", "product", "price")
STRING_FIELDS = ("client", "purchase_date", "product")

SALE_SCHEMA_DDL = "client STRING NOT NULL, purchase_date STRING NOT NULL, product STRING NOT NULL, price INT NOT NULL"

END_MARK = "end of the sales text"

#: Spark's JSON reader by the standard's rules, with its limits on long strings and numbers lifted.
JSON_READER = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "maxNestingDepth": "2000",
               "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
#: Largest VARIANT value.
ELEMENT_BYTES = 128 << 20

# Avro schema of a staged record: a record named Sale with four required fields.
SALE_AVRO_SCHEMA = """{
  "type": "record",
  "name": "Sale",
  "fields": [
    {"name": "client", "type": "string"},
    {"name": "purchase_date", "type": "string"},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "int"}
  ]
}"""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _marked(text: Column, element: str) -> Column:
    """The elements of a text that is one whole JSON array, read as ``element``, else NULL.

    The reader stops at the end of the first value. Wrapped in an array with an end mark,
    a text counts only if the mark follows it directly.
    """
    def whole(both: Column) -> Column:
        mark = F.get(F.get(both, F.lit(1)), F.lit(0))
        mark = F.try_variant_get(mark, "$", "string") if element == "variant" else mark
        return F.when((F.size(both) == 2) & (mark == END_MARK), F.get(both, F.lit(0)))

    return _once(F.from_json(F.concat(F.lit("["), text, F.lit(f',["{END_MARK}"]]')), f"array<array<{element}>>", JSON_READER), whole)


def json_array(text: Column | str) -> Column:
    """ARRAY<VARIANT> of the elements when ``text`` is one whole JSON array, else NULL.

    Each element is a value of its own, so the array may be as large as a text can be. A single
    element of more than 128 MB can't be held; it raises an error instead of passing for broken JSON.
    """
    text = F.col(text) if isinstance(text, str) else text
    too_large = F.raise_error(F.concat(F.lit("a JSON array holds a record of more than 128 MB: "), F.substring(text, 1, 200)))
    return F.coalesce(_marked(text, "variant"),
                      F.when((F.octet_length(text) > ELEMENT_BYTES) & _marked(text, "string").isNotNull(), too_large.cast("array<variant>")))


def json_texts(text: Column | str) -> Column:
    """ARRAY<STRING> of the elements' JSON texts, keys in their order; strings come without quotes."""
    return F.from_json(text, "array<string>", JSON_READER)


def object_keys(text: str) -> Column:
    """ARRAY<ARRAY<STRING>> of the keys of each element of a JSON array text, in their order, each once; NULL for elements without keys.

    The text is read once where all elements are objects. Others make that reading NULL; types are then read from
    the VARIANTs beside the texts, since a string that looks like an object has no keys.
    """
    def keys(record: Column) -> Column:
        return F.array_distinct(F.map_keys(record))  # a record may repeat a key

    mixed = F.zip_with(json_array(text), json_texts(text),
                       lambda v, t: F.when(is_object(v), keys(F.from_json(t, "map<string,string>", JSON_READER))))
    return F.coalesce(F.transform(F.from_json(text, "array<map<string,string>>", JSON_READER), keys), mixed)


def element_count(text: Column | str) -> Column:
    """Number of elements of a JSON array text; NULL when it is not an array."""
    return F.array_size(json_array(text))


def json_text(value: Column) -> Column:
    """Compact JSON text of a VARIANT value (strings quoted, JSON null as ``null``)."""
    return F.to_json(value)


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def _unclear_price(value: Column) -> Column:
    """True when a price may be an integer too long for 64 bits, or a number with a fraction or an exponent.

    Integers within 64 bits are BIGINT variants; other numbers don't tell how they were written.
    """
    kind = F.schema_of_variant(_field(value, "price"))
    return F.coalesce(kind.startswith("DECIMAL(") & kind.endswith(",0)") | (kind == "DOUBLE"), F.lit(False))


def field_fault(value: Column, name: str, record: Column | None = None) -> Column:
    """Fault of one sales field of an object element, NULL when the field is valid.

    'missing' (no such key), 'null' (JSON null), 'wrong_type' (not a JSON
    string; for price not a JSON integer) or 'out_of_range' (an integer price
    outside 32 bits). ``record``, the element's JSON text, tells long integers from
    other numbers; without it they are 'wrong_type' too.
    """
    x = _field(value, name)
    kind = F.schema_of_variant(x)
    if name == "price":
        integer = kind == "BIGINT"
        if record is not None:
            written = F.from_json(record, "price string", JSON_READER)["price"]
            integer = integer | F.when(_unclear_price(value), F.coalesce(written.rlike(r"\A-?[0-9]+\z"), F.lit(False))).otherwise(False)
        typed = (F.when(~integer, F.lit("wrong_type"))
                 .when(F.try_variant_get(x, "$", "int").isNull() | (kind != "BIGINT"), F.lit("out_of_range")))
    else:
        typed = F.when(kind != "STRING", F.lit("wrong_type"))
    return (F.when(x.isNull(), F.lit("missing"))
            .when(F.is_variant_null(x), F.lit("null"))
            .otherwise(typed))


def elements_with_texts(text: str) -> Column:
    """ARRAY<STRUCT<value, record>> of a JSON array: each element and, where prices need it, its JSON text.

    The texts take one more reading of the whole array, made only if a price can't be judged without.
    """
    values = json_array(text)
    texts = F.when(F.exists(values, _unclear_price), json_texts(text))
    return F.when(values.isNotNull(), F.zip_with(values, F.coalesce(texts, F.array().cast("array<string>")),
                                                 lambda v, t: F.struct(v.alias("value"), t.alias("record"))))


def record_faults(value: Column, record: Column) -> Column:
    """ARRAY<STRUCT<field, fault>> of an element's faults; empty when it is a valid sale."""
    per_field = [F.struct(F.lit(name).alias("field"), field_fault(value, name, record).alias("fault")) for name in SALE_FIELDS]
    not_object = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("not_object").alias("fault")))
    return F.when(~is_object(value), not_object).otherwise(
        F.filter(F.array(*per_field), lambda f: f["fault"].isNotNull()))


def is_valid_sale(value: Column) -> Column:
    """True when the element is an object whose four sales fields are all valid.

    The same as no :func:`field_fault` in any field, with each field looked up as few times as can be.
    """
    ok = F.schema_of_variant(_field(value, "price")) == "BIGINT"
    for name in STRING_FIELDS:
        ok = ok & (F.schema_of_variant(_field(value, name)) == "STRING")
    return F.coalesce(ok & F.try_variant_get(value, '$["price"]', "int").isNotNull(), F.lit(False))


def invalid_elements(values: Column | str) -> Column:
    """Number of elements of a :func:`json_array` that are not valid sales records."""
    return F.size(F.filter(values, lambda x: ~is_valid_sale(x)))


def invalid_count(text: str) -> Column:
    """:func:`invalid_elements` of a JSON array text."""
    return invalid_elements(json_array(text))


def cell_text(cells: Column, values: Column, name: str) -> Column:
    """What a record holds under a key: a string's text, or the JSON text of another value with all its digits.

    ``cells`` is the record as MAP<STRING, STRING>, ``values`` as MAP<STRING, VARIANT>. The former
    keeps nested keys in order and ``10.0`` as written, but only the digits of a double.
    Of a repeated key the last value counts.
    """
    last = F.element_at(F.filter(F.map_entries(cells), lambda e: e["key"] == name), -1)["value"]
    text = F.when(F.size(F.array_distinct(F.map_keys(cells))) == F.size(cells), cells[name]).otherwise(last)
    value = values[name]
    exact = F.to_json(value)
    digits = F.schema_of_variant(value).startswith("DECIMAL(") & (text != exact) & (text != F.concat(exact, F.lit(".0")))
    return F.when(digits, exact).otherwise(text)


def sale_columns(value: Column) -> list[Column]:
    """The four typed sales columns of a valid element; strings come back unchanged."""
    return [F.try_variant_get(value, f'$["{n}"]', "string").alias(n) for n in STRING_FIELDS] + [
        F.try_variant_get(value, '$["price"]', "int").alias("price")]
