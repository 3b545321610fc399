"""JSON expressions: canonical serialisation of documents and parsing of bonus payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Time formats inside landed documents.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _sorted_value(c: Column, dtype: T.DataType) -> Column:
    """Rebuild a value so that struct fields appear in code-point order at every level."""
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        rebuilt = F.struct(*[_sorted_value(c[f.name], f.dataType).alias(f.name) for f in fields])
        return F.when(c.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(dtype, T.ArrayType) and _has_struct(dtype.elementType):
        return F.transform(c, lambda x: _sorted_value(x, dtype.elementType))
    return c


def _has_struct(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_struct(dtype.elementType)
    return False


def canonical_json(
    df: DataFrame, columns: list[str] | None = None, ts_format: str = SECONDS_FORMAT
) -> Column:
    """Canonical JSON text of a row: an object of ``columns`` (default all), keys sorted at
    every level, arrays in their order, non-ASCII text kept, nulls written as null and
    timestamps as text in ``ts_format``."""
    names = columns if columns is not None else df.columns
    fields = sorted((df.schema[name] for name in names), key=lambda f: f.name)
    doc = F.struct(*[_sorted_value(F.col(f.name), f.dataType).alias(f.name) for f in fields])
    return F.to_json(
        doc,
        {
            "timestampNTZFormat": ts_format,
            "timestampFormat": ts_format,
            "ignoreNullFields": "false",
        },
    )


# Payment-line fields read from a bonus transaction. Leaves are parsed as text and cast
# afterwards, so a quoted "2" still reads as a quantity and a bad value is detectable.
PAYMENT_FIELDS = ("product_id", "quantity", "price", "bonus_payment", "bonus_grant")
_ENVELOPE = T.StructType(
    [T.StructField("order_id", T.StringType()), T.StructField("product_payments", T.StringType())]
)
_LINE = T.StructType([T.StructField(n, T.StringType()) for n in PAYMENT_FIELDS])
_INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` evaluated once per row.

    They are produced by a generator (``inline`` of a one-element array), whose output the
    optimizer cannot substitute back into later filters; a plain projection would let a
    filter on these columns be pushed below it and repeat the expensive expression in the
    filter condition.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def _payment_lines(text: Column, elements: Column) -> Column:
    """The payment lines of a JSON array, one per element; an element that is no object gives a null line.

    One such element makes ``from_json`` give up the whole array, so only then is each read by itself.
    """
    texts = F.from_json(text, T.ArrayType(T.StringType()))
    is_object = lambda element: F.schema_of_variant(element).startswith("OBJECT")
    one_by_one = F.zip_with(texts, elements, lambda part, element: F.when(is_object(element), F.from_json(part, _LINE)))
    return F.coalesce(F.from_json(text, T.ArrayType(_LINE)), one_by_one)


def parse_bonus_transaction(df: DataFrame, value_col: str = "event_value", into: str = "p") -> DataFrame:
    """Parse a bonus transaction payload once into struct column ``into``.

    Fields: ``valid_json``, ``order_id``, ``is_array`` (``product_payments`` present and an
    array) and ``lines``, an array of text-leaf payment lines.
    """
    text = F.col(value_col)
    step = _evaluate_once(df, _env=F.from_json(text, _ENVELOPE), _valid=F.try_parse_json(text).isNotNull())
    # A quoted string may hold brackets too, so the JSON type decides.
    elements = F.try_variant_get(F.try_parse_json(text), "$.product_payments", "array<variant>")
    is_array = elements.isNotNull()
    step = _evaluate_once(
        step, _is_array=is_array, _lines=F.when(is_array, _payment_lines(F.col("_env.product_payments"), elements))
    )
    return step.withColumn(
        into,
        F.struct(
            F.col("_valid").alias("valid_json"),
            F.col("_env.order_id").alias("order_id"),
            F.col("_is_array").alias("is_array"),
            F.col("_lines").alias("lines"),
        ),
    ).drop("_env", "_valid", "_is_array", "_lines")


def quantity_value(text: Column) -> Column:
    """A payment quantity as int: integer text (quoted or not) is read, anything else is null."""
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("int"))


def number_value(text: Column) -> Column:
    """A payment amount as an exact decimal, or null if the text is not a number."""
    return text.try_cast("decimal(38,10)")
