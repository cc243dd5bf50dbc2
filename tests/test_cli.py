import json
from dataclasses import replace

import pytest

from creaseline.cli import main
from creaseline.models.bundle import production_bundle
from creaseline.sources.tables import read_table
from tests import builders as make
from tests.support import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, lake="lake") -> str:
        main(["--lake", str(tmp_path / lake), *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_raw_files_to_predictions(spark, tmp_path, run, published):
    def write_parquet(name, table, rows):
        make.table(spark, table, rows).write.parquet(str(tmp_path / name))
        return tmp_path / name

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    document = make.match_document(make.innings("A", make.ball(4)), venue="X")
    (input_dir / "2022.zip").write_bytes(make.zip_bytes([("all/1.json", document)]))
    (input_dir / "2.json").write_text(json.dumps(document))
    (input_dir / "teams.csv").write_text(
        "team_variant,team_canonical,team_short_name\nA,A,a\nB,B,b\n"
    )
    (input_dir / "venues.yaml").write_text("venues: [{venue: X, page_title: X}]")
    summary = make.capture(
        1, b'{"title": "X"}', source="venue_pages", url="https://a.example/X"
    )

    run("load-teams", input_dir / "teams.csv")
    assert json.loads(run("extract", input_dir))["files"] == 1
    run("load-bronze")
    run("load-bronze", input_dir)
    assert json.loads(run("reparse", "--limit", 1))["matches"] == 1
    assert json.loads(run("load-matches")) == {
        "errors": 0,
        "matches": 2,
        "deliveries": 2,
    }
    assert json.loads(run("load-matches"))["matches"] == 0
    captures_path = write_parquet("captures", "http_captures", [summary])
    results_path = write_parquet(
        "results", "silver_matches", [make.match("1", 0, "A", "B", "A")]
    )
    run("stream", "captures", captures_path, "team-state", results_path)
    assert "|A " in run("sql", "SELECT team FROM team_state WHERE won = 1")
    assert json.loads(run("check-keys")) == {"passed": True}
    run("load-pages", input_dir / "venues.yaml", "--strict")
    assert "not_null" not in run("build", "--strict")
    assert "train" in run("train", "baseline")
    assert "|dim_venues|1|1|" in run("export", tmp_path / "copy").replace(" ", "")
    assert "|2 " in run("sql", "SELECT count(*) FROM match_set", lake="copy")
    assert "|2 " in run("sql", "SELECT count(*) FROM gold.fact_matches", lake="copy")
    assert "$.info.toss" in run("drift")

    request = {
        "request_id": 1,
        "target_date": make.day(9),
        "team_home": "A",
        "team_away": "B",
    }
    requests_path = write_parquet("requests", "prediction_requests", [request])
    with pytest.raises(FileNotFoundError):
        run("predict", requests_path)
    run(
        "--output",
        tmp_path / "out",
        "predict",
        requests_path,
        "--bundle",
        production_bundle(published),
    )
    scored_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(scored_df, "request_id", "h2h_matches_played") == [
        (1, 2)
    ]
    assert "|1 " in run("sql", "SELECT count(*) FROM request_predictions")

    (input_dir / "3.json").write_text(json.dumps(document))
    run("bucket", 2)
    assert json.loads(run("correct", input_dir))["refreshed"] == 1
    assert "parsed" not in run("ingest-folder", tmp_path / "copy")
