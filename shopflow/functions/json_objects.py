"""Text that holds exactly one JSON object.

The JSON parser stops after the first value and ignores what follows.  So the
text is parsed as the first of two elements of an array.  The second one holds
a hash of the text, which no text can hold itself: if it is not found in its
place, the text closed the array, added elements or was not complete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SEAL = "text_hash"


def one_object(text: Column, schema: T.StructType) -> Column:
    """The object parsed with ``schema``; null for any other text."""
    seal = F.xxhash64(text).cast("string")
    sealed = T.StructType([*schema.fields, T.StructField(_SEAL, T.StringType())])
    held = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{_SEAL}": "'), seal, F.lit('"}]')), T.ArrayType(sealed))

    def first(found: Column) -> Column:
        return F.when((F.size(found) == 2) & F.get(found, F.lit(1))[_SEAL].eqNullSafe(seal), F.get(found, F.lit(0)))

    return F.transform(F.array(held), first)[0]


def variants(names: list[str]) -> T.StructType:
    """A schema that keeps each field as it is written, with its JSON type."""
    return T.StructType([T.StructField(name, T.VariantType()) for name in names])


def json_text(field: Column) -> Column:
    """A variant's text, or null if it is not a JSON string."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def json_number(field: Column) -> Column:
    """A variant's number as a double, or null if it is not a JSON number."""
    return F.when(F.schema_of_variant(field).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(field, "$", "double"))
