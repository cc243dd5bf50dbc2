"""Test schema validation by replacing each value in a valid document with every JSON type."""

import json

import pytest
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from creaseline.ingest.fixtures import PAGE_SCHEMA
from creaseline.ingest.matches import MATCH_SCHEMA
from creaseline.ingest.venues import SUMMARY_SCHEMA
from creaseline.operators.documents import parse_documents
from creaseline.runtime import create_local_df
from tests import builders as make
from tests.odd_tables import FULL_DOCUMENT
from tests.support import records

REPLACEMENT_VALUES = [
    make.ABSENT,
    None,
    True,
    3,
    -40_000,
    2**31,
    10**30,
    1.5e-9,
    "",
    "x",
    "3",
    "NaN",
]
REPLACEMENT_VALUES += [
    "true",
    "{}",
    [],
    ["x"],
    [3],
    [None],
    [[]],
    [{}],
    {},
    {"x": 3},
    {"x": "y"},
]

FIXTURE_PAGE = {
    "status": "ok",
    "data": [make.fixture("1", "Live", teams=["A"], matchEnded=False)],
}
VENUE_SUMMARY = {
    "title": "X",
    "extract": "x",
    "coordinates": {"lat": 1.5, "lon": 2},
    "content_urls": {"desktop": {"page": "https://pages.example/X"}},
}


def paths(value: object, prefix: str = ""):
    entries = enumerate(value) if isinstance(value, list) else value.items()
    for key, child in entries:
        yield f"{prefix}{key}"
        if isinstance(child, list | dict):
            yield from paths(child, f"{prefix}{key}.")


def conforms_to_type(value: object, data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            (
                f.nullable
                if value.get(f.name) is None
                else conforms_to_type(value[f.name], f.dataType)
            )
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            conforms_to_type(item, data_type.elementType) for item in value
        )
    if isinstance(data_type, MapType):
        return isinstance(value, dict) and all(
            conforms_to_type(v, data_type.valueType) for v in value.values()
        )
    bits = {"smallint": 16, "int": 32}.get(data_type.simpleString())
    if bits:
        return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    allowed_types = {
        "string": [str],
        "boolean": [bool],
        "double": [int, float],
        "variant": [type(value)],
    }
    return type(value) in allowed_types[data_type.simpleString()]


@pytest.mark.parametrize(
    ("shape", "sound"),
    [
        (MATCH_SCHEMA, FULL_DOCUMENT),
        (PAGE_SCHEMA, FIXTURE_PAGE),
        (SUMMARY_SCHEMA, VENUE_SUMMARY),
    ],
    ids=["match", "page", "summary"],
)
def test_schema_validation_matches_reference_type_check(spark, shape, sound):
    mutations = {f"$={value!r}": value for value in REPLACEMENT_VALUES[1:]} | {
        f"{path}={value!r}": make.changed(sound, path, value)
        for path in paths(sound)
        for value in REPLACEMENT_VALUES
    }
    rows = [(change, json.dumps(document)) for change, document in mutations.items()]
    parsed_df = parse_documents(
        create_local_df(spark, rows, "change string, text string"), "text", shape
    )
    valid_changes = {
        row["change"]
        for row in records(parsed_df.filter("reason IS NULL").select("change"))
    }
    schema = StructType.fromDDL(shape)
    assert valid_changes == {
        change
        for change, document in mutations.items()
        if conforms_to_type(document, schema)
    }
