import io
import os
import zipfile

import pytest

from creaseline.ingest import bronze, matches
from creaseline.ingest.folders import ingest_match_folder
from creaseline.sources import files
from tests import builders as make
from tests.support import collect_sorted_tuples


def test_match_folder_load_preserves_raw_content(spark, lake, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    assert (
        bronze.load_bronze(lake, files.read_match_folder(spark, str(folder)))["loaded"]
        == 0
    )

    # The truncated and incorrectly encoded files are synthetic test data.
    contents = {
        "1.json": '{\r\n "venue": "Château"\n}\n'.encode(),
        "a b+c%.json": b"[]",
        "cut.json": b'{"info":',
        "latin.json": '"é"'.encode("latin-1"),
        "notes.txt": b"{}",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    report = bronze.load_bronze(lake, files.read_match_folder(spark, str(folder)))
    assert report == {"loaded": 2, "malformed": 2}
    assert collect_sorted_tuples(
        lake.read(bronze.BRONZE_MATCHES), "match_id", "raw_content"
    ) == [
        ("1", contents["1.json"].decode()),
        ("a b+c%", "[]"),
    ]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.read_match_folder(spark, str(tmp_path / "missing"))


def test_venue_aliases_preserve_yaml_order(spark, tmp_path):
    path = tmp_path / "venues.yaml"
    path.write_text(
        "venues:\n- {venue: 'X, Town', title: Old}\n- {venue: 'X, Town', title: New}\n"
    )
    aliases_df = files.read_venue_alias_yaml(spark, str(path), title_field="title")
    assert collect_sorted_tuples(aliases_df) == [
        (1, "X, Town", "Old"),
        (2, "X, Town", "New"),
    ]


def test_loads_hidden_files_and_oversized_json_values(spark, lake, tmp_path):
    contents = {
        "_2": "{}",
        ".3": "[]",
        "deep": "[" * 1100 + "]" * 1100,
        "long_key": '{"' + "k" * 60_000 + '": 1}',
        "long_number": "[" + "7" * 1100 + "]",
    }
    folder = tmp_path / "files"
    folder.mkdir()
    for match_id, content in contents.items():
        (folder / f"{match_id}.json").write_text(content)
        os.utime(folder / f"{match_id}.json", (0, make.timestamp_at(5).timestamp()))
    report = bronze.load_bronze(lake, files.read_match_folder(spark, str(folder)))
    assert report == {"loaded": 5, "malformed": 0}
    actual = collect_sorted_tuples(
        lake.read(bronze.BRONZE_MATCHES), "match_id", "raw_content", "ingested_at"
    )
    assert actual == sorted((*item, make.timestamp_at(5)) for item in contents.items())


def test_folder_ingest_reports_status_of_every_file(lake, tmp_path):
    def write_file(match_id: str, content: object, hours: int = 5) -> int:
        path = folder / f"{match_id}.json"
        size = path.write_bytes(make.as_text(content).encode())
        os.utime(path, (0, make.timestamp_at(hours).timestamp()))
        return size

    folder = tmp_path / "in box é"
    (folder / "folder.json").mkdir(parents=True)
    # The empty, truncated and invalid files are synthetic test data.
    two_ball_match = make.match_document(make.innings("A", make.ball(), make.ball()))
    expected = [
        (".3", write_file(".3", make.match_document()), "parsed", 0, None),
        ("_2", write_file("_2", two_ball_match), "parsed", 2, None),
        ("cut", write_file("cut", '{"é":'), "malformed", 0, "malformed JSON"),
        ("empty", write_file("empty", ""), "malformed", 0, "empty file"),
        ("other", write_file("other", {}), "rejected", 0, "$.info is missing"),
    ]
    assert collect_sorted_tuples(ingest_match_folder(lake, str(folder))) == expected
    assert collect_sorted_tuples(lake.read(bronze.BRONZE_MATCHES), "match_id") == [
        (".3",),
        ("_2",),
        ("other",),
    ]
    assert lake.read(bronze.MALFORMED_FILES).count() == 2

    stale_file_size = write_file("_2", make.match_document(), hours=4)
    expected[1] = ("_2", stale_file_size, "superseded", 0, "a newer file is loaded")
    assert collect_sorted_tuples(ingest_match_folder(lake, str(folder))) == expected
    assert (
        collect_sorted_tuples(lake.read(matches.DELIVERIES), "match_id")
        == [("_2",)] * 2
    )


def make_mixed_compression_archive(
    member_count: int,
) -> tuple[bytes, list[tuple[str, bytes]]]:
    """Return a stub-prefixed ZIP archive and its members, cycling through compression methods."""
    buffer = io.BytesIO()
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    documents = (
        make.match_document(city=f"town {n:03}" * 20) for n in range(member_count)
    )
    members = [
        (f"é/{n:03}.json", make.as_text(doc).encode())
        for n, doc in enumerate(documents)
    ]
    with zipfile.ZipFile(buffer, "w") as archive:
        for i, (path, content) in enumerate(members):
            archive.writestr(path, content, methods[i % len(methods)])
    return b"stub" + buffer.getvalue(), members
