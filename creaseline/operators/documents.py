"""Parse and validate JSON documents against a declared schema.

Required fields are marked `NOT NULL` in the Spark schema. Undeclared fields are ignored, and arrays
and maps may not contain nulls. `from_json` enforces only part of this: it ignores `NOT NULL` and
coerces any JSON value into a string field. This module adds the remaining checks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from creaseline.functions.json_text import STRICT_JSON_OPTIONS, is_well_formed

_CORRUPT_RECORD_COLUMN = "_unreadable"

# Matches a number, boolean, array or object that was coerced to a string. None of these starts with
# an uppercase letter, so most names can skip the regex.
_MAYBE_NON_STRING_PATTERN = (
    r'^(?:[\\[{"]|(?:true|false|-?[0-9.]+(?:[eE][-+]?[0-9]+)?)$)'
)


def parse_documents(
    df: DataFrame,
    json_col: str,
    schema_ddl: str,
    rules: Callable[[Column], Column] | None = None,
    *,
    well_formed: bool = False,
) -> DataFrame:
    """Parse `json_col` into `document` and add a rejection `reason`, null for valid documents.

    `rules` applies extra validation to schema-conforming documents and returns a reason or null.
    Set `well_formed` if the JSON syntax has already been validated.
    """
    schema = StructType.fromDDL(schema_ddl)
    read_schema = StructType(
        [*schema.toNullable(), StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    document = F.from_json(
        json_col,
        read_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    parsed = _with_column_computed_once(df, "document", document)

    # Nearly all documents pass on the first parse. Only those with a missing value or a possibly
    # coerced string are parsed again, using variants to preserve the original JSON types.
    needs_reparse = F.expr(
        _first_schema_violation_expr("document", schema, "")
    ).isNotNull()
    variant_schema = _replace_strings_with_variants(schema)
    reparsed = F.when(
        needs_reparse,
        F.from_json(json_col, variant_schema.toNullable(), STRICT_JSON_OPTIONS),
    )
    reasons = [
        (
            F.lit(None)
            if well_formed
            else F.when(~is_well_formed(F.col(json_col)), "malformed JSON")
        ),
        F.when(
            F.col("document")[_CORRUPT_RECORD_COLUMN].isNotNull(),
            "a value has the wrong type or size",
        ),
        F.when(
            F.col("_exact").isNotNull(),
            F.expr(_first_schema_violation_expr("_exact", schema, "", exact=True)),
        ),
        rules(F.col("document")) if rules else F.lit(None),
    ]
    parsed = parsed.withColumn("_exact", reparsed)
    return _with_column_computed_once(parsed, "reason", F.coalesce(*reasons)).drop(
        "_exact"
    )


def _with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a one-row generator so that downstream filters do not recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _replace_strings_with_variants(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(f.name, _replace_strings_with_variants(f.dataType))
                for f in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_replace_strings_with_variants(dtype.elementType))
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, _replace_strings_with_variants(dtype.valueType))
    return VariantType() if isinstance(dtype, StringType) else dtype


def _first_schema_violation_expr(
    value: str, dtype: DataType, path: str, required: bool = True, exact: bool = False
) -> str:
    """Build a SQL expression reporting the first violation of `dtype` in `value`, or null if none.

    Set `exact` if `value` was parsed with its original JSON types preserved.
    """
    violation = "NULL"
    if isinstance(dtype, StructType):
        field_violations = (
            _first_schema_violation_expr(
                f"{value}.{f.name}",
                f.dataType,
                f"{path}.{f.name}",
                not f.nullable,
                exact,
            )
            for f in dtype
        )
        violation = f"coalesce({', '.join(field_violations)})"
    elif isinstance(dtype, MapType):
        violation = _first_schema_violation_expr(
            f"map_values({value})", ArrayType(dtype.valueType), path, exact=exact
        )
    elif isinstance(dtype, ArrayType):
        item = f"item{path.count('[]')}"
        item_violation = _first_schema_violation_expr(
            item, dtype.elementType, f"{path}[]", exact=exact
        )
        violation = f"array_min(transform({value}, {item} -> {item_violation}))"
    elif isinstance(dtype, StringType) and exact:
        violation = (
            f"IF(schema_of_variant({value}) = 'STRING', NULL, '${path} is not text')"
        )
    elif isinstance(dtype, StringType):
        maybe_coerced = f"({value} < 'A' OR {value} >= '[') AND {value} RLIKE '{_MAYBE_NON_STRING_PATTERN}'"
        violation = f"IF({maybe_coerced}, '${path} may not be text', NULL)"

    is_missing = f"{value} IS NULL"
    if isinstance(
        _replace_strings_with_variants(dtype) if exact else dtype, VariantType
    ):
        is_missing += f" OR is_variant_null({value})"
    missing_reason = f"'${path} is missing'" if required else "CAST(NULL AS STRING)"
    return f"IF({is_missing}, {missing_reason}, {violation})"
