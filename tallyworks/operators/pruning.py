"""Query plan helpers that let Spark skip unnecessary work."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without re-evaluating them.

    Predicate pushdown inlines projected expressions into the filter, which would split and parse
    a line once per condition. Spark cannot push down predicates on a generator's output.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(record)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))
