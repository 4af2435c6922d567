"""End-to-end and restart tests, from raw files to reports, on a dataset small enough to verify by hand."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    make_bbox_ring,
    read_csv_rows,
    make_geojson_feature,
    list_part_files,
    collect_rows,
    write_tables,
)
from zoneload import cli
from zoneload.errors import (
    MissingColumnsError,
    NoMatchError,
    StageNotReadyError,
    ZoneloadError,
)
from zoneload.plans.incremental.deliveries import import_deliveries
from zoneload.plans.runs.stages import STAGES, RunContext

# Synthetic input. The top-scoring pincode, 643001, has no coordinates, so it affects the z-scores but not the index.
FILES = {
    "raw/Enrolment/e.csv": """date,state,district,pincode,age_0_5,age_5_17,age_18_greater
01-12-2025, delhi ,central,110001,10,5,2
15-12-2024,Delhi,Central,110001.0,2,x,1
03-11-2025,ORISSA,khordha,751 001,4,0,4
31-02-2025,Select,tuticorin,628001,2,5,1
05-01-2025,Delhi,Central,11001,9,9,9
""",
    "raw/Biometric/b.csv": """date,state,district,pincode,bio_age_5_17,bio_age_17_
02-12-2025,Delhi,Central,110001,4,5
09-11-2025,Delhi,Central,110001,0,5
10-10-2025,tamil nadu,the nilgiris,643001,20,25
""",
    "raw/Demographics/d.csv": """date,state,district,pincode,demo_age_5_17,demo_age_17_
20-11-2025,Orissa,Khordha,751001,2,10
07-01-2025,chhattisgarh,JANJGIR-CHAMPA,495668,10,0
""",
    "directory.csv": """OfficeName,PinCode,District,StateName,Latitude,Longitude
A,110001,WRONG,DELHI,0,77.2
B,110001,CENTRAL,DELHI,28.6,77.2
C,110001,LATER,DELHI,28.7,77.3
D,751001,KHORDHA,ODISHA,20.3,85.8
E,643001,NILGIRIS,TAMIL NADU,NA,NA
F,495668,,,22.0,82.6
""",
    "boundary.geojson": '{"features": ['
    + make_geojson_feature("west", [make_bbox_ring(70, 10, 85, 35)])
    + "]}",
}
EXPECTED_OVERVIEW = [
    ("110001", "CENTRAL", "DELHI", 13.275, 0.784717, "Moderate", 100.0, True, True),
    ("495668", None, None, 0.216, -1.400075, "Moderate", -178.4179, True, True),
    (
        "751001",
        "KHORDHA",
        "ODISHA",
        5.727273,
        -0.478030,
        "Moderate",
        -60.91752,
        True,
        False,
    ),
]


@pytest.fixture
def run(spark, tmp_path, out_dir) -> RunContext:
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    input_paths = (
        str(tmp_path / name) for name in ("raw", "directory.csv", "boundary.geojson")
    )
    return RunContext(spark, str(tmp_path), out_dir, *input_paths)


def assert_overview(run: RunContext) -> None:
    for row, expected in zip(
        sorted(run.overview().collect()), EXPECTED_OVERVIEW, strict=True
    ):
        assert list(row) == [
            pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
            for value in expected
        ]


def starts(run: RunContext) -> dict[str, int]:
    return {
        name: len(list(Path(run.out_dir, "_stages", name).glob("[0-9]*-started")))
        for name in STAGES
    }


def test_all_outputs(spark, run, out_dir):
    run.complete()
    assert_overview(run)
    assert [
        part.read_text() for part in list_part_files(f"{out_dir}/priority_list")
    ] == [
        "pincode,district,state,severity,Criticality_Index\n"
        "110001,CENTRAL,DELHI,Moderate,100.0\n"
        "751001,KHORDHA,ODISHA,Moderate,-60.92\n"
        "495668,,,Moderate,-178.42\n"
    ]
    scores = [
        json.loads(line)
        for part in list_part_files(f"{out_dir}/scores")
        for line in part.read_text().splitlines()
    ]
    assert [score["pincode"] for score in scores] == [
        "643001",
        "110001",
        "751001",
        "495668",
    ]
    assert read_csv_rows(f"{out_dir}/severity_distribution") == [
        {"severity": "Moderate", "position": "4", "pincodes": "3"}
    ]
    assert collect_rows(spark.read.parquet(f"{out_dir}/totals/scores")) == [(4, 3)]
    assert read_csv_rows(f"{out_dir}/top_states") == []
    assert [row["District"] for row in read_csv_rows(f"{out_dir}/top_districts")] == [
        "CENTRAL",
        "KHORDHA",
    ]
    popups = collect_rows(spark.read.parquet(f"{out_dir}/map_markers").select("popup"))
    assert popups == [
        ("Well Served\nPIN: 495668",),
        ("Central\nWell Served\nPIN: 110001",),
    ]
    heat_points = sorted(collect_rows(spark.read.parquet(f"{out_dir}/heat_points")))
    assert heat_points == [
        (22.0, 82.6, scores[3]["z_score"]),
        (28.6, 77.2, scores[1]["z_score"]),
    ]


def test_bulk_delivery_import_produces_same_overview(spark, run):
    import_deliveries(spark, run.raw_dir, run.data_dir)
    run = replace(run, raw_dir=None)
    run.complete()
    assert_overview(run)


def test_run_fails_without_input_source(run):
    with pytest.raises(FileNotFoundError):
        replace(run, raw_dir=f"{run.raw_dir}-mistyped").complete()
    with pytest.raises(ZoneloadError, match="neither feed tables nor uploads"):
        replace(run, raw_dir=None).complete()


def test_restart_skips_completed_stages_and_ignores_partial_output(
    run, out_dir, monkeypatch
):
    def fail_after_partial_write(run: RunContext) -> None:
        Path(out_dir, "scores").mkdir()
        Path(out_dir, "scores/part-0.json").write_text(
            '{"pincode": "110001", "EMA_i": 1, "z_score": 9}\n'
        )
        raise InterruptedError

    write_tables(Path(run.data_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            STAGES, "scores", replace(STAGES["scores"], action=fail_after_partial_write)
        )
        run.complete()
    with pytest.raises(StageNotReadyError):
        run.run_stage("reports")

    run.complete()
    assert_overview(run)
    run.complete()
    run.run_stage("reports")
    assert starts(run) == {
        "deliveries": 1,
        "uploads": 1,
        "master": 1,
        "scores": 2,
        "map": 1,
        "reports": 2,
    }
    assert_overview(run)


def test_changed_input_reruns_only_dependent_stages(run):
    write_tables(Path(run.data_dir))
    run.complete()
    Path(run.directory_csv).write_text(
        FILES["directory.csv"].replace("NA,NA", "11.4,76.7")
    )
    run.complete()
    assert starts(run) == {
        "deliveries": 1,
        "uploads": 1,
        "master": 2,
        "scores": 1,
        "map": 2,
        "reports": 2,
    }
    assert [
        row.pincode
        for row in run.overview().filter("Criticality_Index = 100").collect()
    ] == ["643001"]


@pytest.mark.parametrize(
    ("directory", "error"),
    [
        ("pincode,district,latitude,longitude\n", MissingColumnsError),
        (
            "pincode,district,statename,latitude,longitude\n999999,A,B,1,2\n",
            NoMatchError,
        ),
    ],
)
def test_run_fails_on_invalid_pincode_directory(run, out_dir, directory, error):
    Path(run.directory_csv).write_text(directory)
    with pytest.raises(error):
        run.complete()
    assert not Path(out_dir, "priority_list").exists()


def test_cli_commands(spark, run, small_dir, tmp_path, monkeypatch, capsys, caplog):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    caplog.set_level("INFO", "zoneload")
    assert cli.main(["run_stage", "scores", run.data_dir, run.out_dir]) == 1
    assert "stage deliveries has not finished" in caplog.text

    input_args = [
        "--raw-dir",
        run.raw_dir,
        "--directory-csv",
        run.directory_csv,
        "--geojson",
        run.geojson,
    ]
    assert (
        cli.main(["full_run", run.data_dir, "--out-dir", run.out_dir, *input_args]) == 0
    )
    assert "KHORDHA" in capsys.readouterr().out

    save_path = str(tmp_path / "saved")
    assert (
        cli.main(
            [
                "score_backfill",
                small_dir,
                "--period",
                "2025-02-01..2025-03-31",
                "--save",
                save_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(save_path).select("as_of").distinct().count() == 2
