"""Parse the string fields of CSV records into the types declared in the table schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillwise.functions.text import parse_integer, parse_number, parse_timestamp
from tillwise.sources.schemas import Source


def with_declared_types(records: DataFrame, source: Source) -> DataFrame:
    """Parse the table's string columns into their declared types.

    Adds a ``fault`` column with the validation error, such as ``malformed order_id``, or null for valid records.
    """
    typed_names = {name: f"_typed_{name}" for name in source.columns}
    errors = []
    for field in source.schema:
        raw_value = F.col(field.name)
        parsed_value = F.col(typed_names[field.name])
        if not field.nullable:
            errors.append(F.when(raw_value.isNull(), f"missing {field.name}"))
        if not isinstance(field.dataType, StringType):
            errors.append(
                F.when(
                    raw_value.isNotNull() & parsed_value.isNull(),
                    f"malformed {field.name}",
                )
            )
    parsed = records.withColumns(
        {typed_names[field.name]: _parse_field(field) for field in source.schema}
    )
    typed_columns = {
        name: F.col(typed_name) for name, typed_name in typed_names.items()
    }
    return (
        parsed.withColumn("fault", F.coalesce(*errors))
        .withColumns(typed_columns)
        .drop(*typed_names.values())
    )


def _parse_field(field: StructField) -> Column:
    match field.dataType:
        case IntegralType():
            return parse_integer(field.name, field.dataType.simpleString())
        case DoubleType():
            return parse_number(field.name)
        case TimestampNTZType():
            return parse_timestamp(field.name)
        case _:
            return F.col(field.name)
