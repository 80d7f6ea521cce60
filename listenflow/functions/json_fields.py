"""JSON fields read by the type their value is written in.

Spark's JSON reader turns a number into text, and the text "NaN" into a number, where a schema asks for it. Read as
``variant``, a field keeps its own type; of a key that occurs twice, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_fields(text: Column, names: list[str]) -> Column:
    """The named fields of a JSON object's text, each as it is written."""
    return F.from_json(text, ", ".join(f"{name} variant" for name in names))


def typed_value(value: Column, data_type: T.DataType) -> Column:
    """A field as text, whole number or number; NULL where it is written as something else."""
    written = F.schema_of_variant(value)
    if isinstance(data_type, T.StringType):
        return F.when(written == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(data_type, T.LongType):
        return F.when(written == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    number = F.when(written.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))
    return number.cast(data_type)
