"""Small DataFrames, such as model coefficients, built without starting a Python worker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from literal `rows` and a DDL `schema`.

    The optimizer can detect when it is empty and prune the joins and unions that involve it.
    """
    fields = StructType.fromDDL(schema).fields

    def to_struct(values: Sequence) -> Column:
        pairs = zip(fields, values, strict=True)
        return struct(
            *(lit(v).cast(field.dataType).alias(field.name) for field, v in pairs)
        )

    structs = [to_struct(row) for row in rows or [[None] * len(fields)]]
    df = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    return df if rows else df.limit(0)
