"""Profile the fields and types received from each source to detect schema drift and unparsed fields.

Paths use `$` for the document root, `.key` for an object field and `[]` for an array element. Each
document is pre-aggregated to counts per path and type, so repeated deliveries add no shuffle rows.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from creaseline.functions.json_text import constant, is_well_formed
from creaseline.ingest.bronze import validate_files
from creaseline.ingest.fixtures import FIXTURE_SOURCE, PAGE_SCHEMA
from creaseline.ingest.matches import MATCH_SCHEMA
from creaseline.ingest.responses import is_usable
from creaseline.ingest.venues import SUMMARY_SCHEMA, VENUE_SOURCE
from creaseline.operators.keyed import latest_per_key
from creaseline.runtime import repartition_across_cores

FILE_SOURCE = "match_files"
SOURCE_SCHEMAS = {
    FILE_SOURCE: MATCH_SCHEMA,
    FIXTURE_SOURCE: PAGE_SCHEMA,
    VENUE_SOURCE: SUMMARY_SCHEMA,
}

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_DOCUMENT_COLUMNS = ("source", "seen_at", "text")
_FIELD_PROFILE_SCHEMA = "array<struct<path: string, holder: string, json_type: string, occurrences: bigint>>"


def extract_file_documents(match_files: DataFrame) -> DataFrame:
    """Return deduplicated, well-formed match file versions as `source`, `seen_at` and `text`."""
    versions_df = latest_per_key(
        match_files, ["file_name", "ingested_at"], ["raw_content"]
    )
    well_formed_df = validate_files(versions_df).filter("well_formed")
    return well_formed_df.select(F.lit(FILE_SOURCE), "ingested_at", "raw_content").toDF(
        *_DOCUMENT_COLUMNS
    )


def extract_response_documents(responses: DataFrame) -> DataFrame:
    """Return successful, well-formed responses with the same schema as `extract_file_documents`."""
    well_formed_df = repartition_across_cores(responses.filter(is_usable())).filter(
        is_well_formed(F.col("response_body"))
    )
    return well_formed_df.select("source", "fetched_at", "response_body").toDF(
        *_DOCUMENT_COLUMNS
    )


def profile_fields(
    documents: DataFrame, schemas: Mapping[str, str] = SOURCE_SCHEMAS
) -> DataFrame:
    """Return counts, first/last seen times and a `modelled` flag per `source`, `path` and `json_type`.

    A path is modelled if it is in its source's schema, regardless of type. Documents that fail
    validation are included. If an object has duplicate keys, only the last value is counted.
    """
    profile_type = to_arrow_type(DataType.fromDDL(_FIELD_PROFILE_SCHEMA))

    @F.arrow_udf(_FIELD_PROFILE_SCHEMA)
    def count_field_types(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_count_types_by_path(text.as_py()) for text in texts], profile_type
        )

    counts_df = documents.select(
        "source", "seen_at", count_field_types("text").alias("found")
    )
    return (
        counts_df.select("source", "seen_at", F.inline("found"))
        .groupBy("source", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("documents"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.bool_or(_is_modelled(schemas)).alias("modelled"),
        )
    )


def _count_types_by_path(text: str) -> list[tuple]:
    """Count JSON types per path. Values are batched by path so each path string is built once."""
    counts = Counter()
    parent_paths = {}
    stack = [("$", [json.loads(text, parse_int=float)])]
    while stack:
        path, values = stack.pop()
        values_by_key, elements = defaultdict(list), []
        for value in values:
            if type(value) is dict:
                for key, child in value.items():
                    values_by_key[key].append(child)
            elif type(value) is list:
                elements += value
        for value_type, count in Counter(map(type, values)).items():
            counts[path, _JSON_TYPES[value_type]] += count
        for key, child_values in values_by_key.items():
            # JSON allows escaped lone surrogates, which cannot be encoded as UTF-8.
            child_path = f"{path}.{key}".encode(errors="replace").decode()
            parent_paths[child_path] = path
            stack.append((child_path, child_values))
        if elements:
            stack.append((f"{path}[]", elements))
    return [
        (path, parent_paths.get(path), json_type, count)
        for (path, json_type), count in counts.items()
    ]


def _is_modelled(schemas: Mapping[str, str]) -> Column:
    """Check whether the source's schema contains `path` or has a map at its parent path (`holder`)."""
    path_types_by_source = {
        source: dict(_iter_schema_paths(StructType.fromDDL(ddl)))
        for source, ddl in schemas.items()
    }

    def is_schema_path(column: str, type_class: type) -> Column:
        paths = {
            source: [p for p in types if isinstance(types[p], type_class)]
            for source, types in path_types_by_source.items()
        }
        source_paths = F.try_element_at(
            constant(paths, "map<string, array<string>>"), F.col("source")
        )
        return F.array_contains(source_paths, F.col(column)).eqNullSafe(True)

    return is_schema_path("path", DataType) | is_schema_path("holder", MapType)


def _iter_schema_paths(
    data_type: DataType, path: str = "$"
) -> Iterator[tuple[str, DataType]]:
    yield path, data_type
    if isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_schema_paths(field.dataType, f"{path}.{field.name}")
