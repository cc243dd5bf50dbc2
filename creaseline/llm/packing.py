"""Pack input columns into a struct so they pass through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_ROW_COLUMN = "row"


def pack_row() -> Column:
    return F.struct("*").alias(PACKED_ROW_COLUMN)


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the packed struct and append `new_columns`, replacing columns of the same name."""
    replaced = {name.lower() for name in new_columns}
    retained = [
        name
        for name in df.schema[PACKED_ROW_COLUMN].dataType.names
        if name.lower() not in replaced
    ]
    return df.select(
        *(F.col(PACKED_ROW_COLUMN)[name].alias(name) for name in retained),
        *(column.alias(name) for name, column in new_columns.items()),
    )
