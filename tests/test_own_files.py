"""Tests for user-supplied deliveries, cleaned files, exports and settings. Inputs are synthetic, some deliberately corrupt."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_bbox_ring,
    read_csv_rows,
    make_geojson_feature,
    list_part_files,
    collect_rows,
    write_tables,
)
from zoneload.catalog import JOBS
from zoneload.errors import NoMatchError, ZoneloadError
from zoneload.plans.incremental.deliveries import (
    FeedTables,
    append_deliveries,
    import_deliveries,
)
from zoneload.session import session_setting
from zoneload.settings import Settings, load_settings, write_settings
from zoneload.sources.csv_tables import write_csv
from zoneload.sources.folders import Folder, Journal
from zoneload.sources.tables import read_feed_rows

HEADER = "date,state,district,pincode,bio_age_5_17,bio_age_17_\n"
LINE = "1-12-2025,S,D,110001,1,2\n"


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("latin-1"))
    return str(path)


def read_findings(data_dir: str, name: str) -> list[tuple]:
    return sorted(
        tuple(row.values())[1:]
        for row in read_csv_rows(f"{data_dir}/imports/findings/{name}")
    )


def test_import_aligns_columns_by_name_across_splits_and_reports_unreadable_files(
    spark, tmp_path, many_tasks
):
    feed_dir = tmp_path / "raw/Biometric"
    data_dir = str(tmp_path / "data")
    write(
        feed_dir / "large.csv",
        HEADER + "".join(f"1-1-2025,É,D,{n},1,2\r\n\n" for n in range(2000)),
    )
    write(
        feed_dir / "a+b [1].csv",
        'bio_age_17_,pincode,Report Date,state\n7,9,2-2-2025,"é\nx"\n',
    )
    write(feed_dir / "_b.csv", "Month,pincode,remarks\nDec,NA,kept\n")
    write(feed_dir / "shifted.csv", HEADER + LINE + "3-3-2025,S,D,110001,1,200,3\n")
    write(
        feed_dir / "stray quote.csv", HEADER + LINE * 10 + '1-1-2025,"S\n' + LINE * 989
    )
    write(feed_dir / "no bytes.csv", "")
    write(feed_dir / "notes.txt", HEADER + "ignored\n")
    (feed_dir.parent / "enrolment").mkdir()
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "9000"):
        import_deliveries(spark, str(feed_dir.parent), data_dir)

    appended_df = FeedTables(spark, data_dir).appended_rows()
    expected = [
        ("large.csv", n + 1, "1-1-2025", "É", "D", str(n), None, "1", "2")
        for n in range(2000)
    ]
    expected.append(("a+b [1].csv", 1, "2-2-2025", "é\nx", None, "9", None, None, "7"))
    expected.append(("_b.csv", 1, *[None] * 7))
    assert_same_rows(appended_df.drop("feed", "row_id"), expected)
    assert read_feed_rows(spark, data_dir).select("row_id").distinct().count() == len(
        expected
    )
    assert read_findings(data_dir, "unreadable_deliveries") == [
        ("no bytes.csv", "empty"),
        ("shifted.csv", "surplus_fields"),
        ("stray quote.csv", "open_quote"),
    ]
    cleaned_prefix = f"{data_dir}/imports/cleaned_files/feed=biometric/file_name="
    assert read_csv_rows(cleaned_prefix + "_b.csv") == [
        {"Month": "Dec", "pincode": "", "remarks": "kept"}
    ]
    assert [
        row["pincode"] for row in read_csv_rows(cleaned_prefix + "large.csv")
    ] == list(map(str, range(2000)))


def test_split_and_whole_file_reads_parse_quotes_identically(spark, tmp_path, out_dir):
    rng = random.Random(3)
    tokens = ["a", "é", ",", '"', '"', '""', "\n", "\r\n", "\r"]
    texts = {
        f"{n}.csv": HEADER
        + "".join(rng.choices(tokens, k=rng.randrange(40))).rstrip("\r")
        for n in range(40)
    }
    for name, text in texts.items():
        write(tmp_path / "raw/Biometric" / name, text)
    uploads = [
        (n, "biometric", name, at("2025-01-01"), texts[name].encode("latin-1"))
        for n, name in enumerate(texts)
    ]
    whole_file_df = append_deliveries(
        spark, write_tables(tmp_path / "log", feed_files=uploads), out_dir
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "64"):
        import_deliveries(spark, str(tmp_path / "raw"), str(tmp_path / "data"))
    assert_same_rows(
        FeedTables(spark, str(tmp_path / "data")).appended_rows(), whole_file_df
    )
    unreadable = read_findings(out_dir, "unreadable_deliveries")
    assert (
        read_findings(str(tmp_path / "data"), "unreadable_deliveries") == unreadable
        and 0 < len(unreadable) < 30
    )


def test_deliveries_are_appended_exactly_once_after_interrupted_runs(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "data")
    write_tables(
        Path(data_dir),
        biometric_feed=[(7, "old.csv", at("2025-01-01"), *LINE.split(","))],
    )

    def simulate_crash(*_) -> None:
        raise InterruptedError

    write(raw_dir / "Biometric/a.csv", HEADER + LINE * 2)
    os.utime(write(raw_dir / "Biometric/b.csv", HEADER + '"'), (1, 1))
    for crash_point in ((Journal, "append"), (Folder, "move_to")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*crash_point, simulate_crash)
            import_deliveries(spark, str(raw_dir), data_dir)
    write(raw_dir / "Biometric/a.csv", HEADER + LINE * 5)
    write(raw_dir / "Biometric/b.csv", HEADER + LINE)
    for _ in range(2):
        import_deliveries(spark, str(raw_dir), data_dir)
        feed_df = read_feed_rows(spark, data_dir).select("row_id", "source_file")
        assert_same_rows(
            feed_df, [(7, "old.csv"), (8, "a.csv"), (9, "a.csv"), (10, "b.csv")]
        )
    assert (
        read_findings(data_dir, "changed_deliveries"),
        read_findings(data_dir, "unreadable_deliveries"),
    ) == ([("a.csv",)], [])


def test_cleaned_directory_is_scored_without_recleaning(spark, tmp_path, out_dir):
    csv_text = (
        "Month,pincode,age_18_greater\nDec,110001,10\nDec,110002,1,\nNov,110003,40\n"
    )
    write(tmp_path / "cleaned/Enrolment/a.csv", csv_text)
    write(tmp_path / "cleaned/Enrolment/b.csv", "pincode\n110004\n")
    scores_df = JOBS["score_feed_files"](
        spark, "unused", out_dir, cleaned_dir=str(tmp_path / "cleaned")
    )
    assert_same_rows(scores_df, [("110001", 1, 3.0, -1.0), ("110003", 1, 9.0, 1.0)])
    assert [
        row["file_name"] for row in read_csv_rows(f"{out_dir}/findings/unscored_files")
    ] == ["b.csv"]
    assert not Path(out_dir, "cleaned_files").exists()


def test_publishing_from_exports_does_not_require_data_dir(spark, tmp_path, out_dir):
    scores = [
        {"pincode": 100000 + n, "EMA_i": 1, "z_score": 4 - n / 100} for n in range(201)
    ]
    old_locations = {100000 + n: "D,S,20,80" for n in range(1, 201)}
    new_locations = old_locations | {
        100000: "D,S,20,80",
        100001: "E,S,50,80",
        100002: "D,,20,80",
    }

    def write_master_csv(name: str, locations: dict) -> str:
        lines = (f"{pincode},{location}\n" for pincode, location in locations.items())
        return write(
            tmp_path / name,
            "pincode,district,statename,latitude,longitude\n" + "".join(lines),
        )

    exports = {
        "scores_json": write(tmp_path / "s.json", json.dumps(scores)),
        "master_csv": write_master_csv("new.csv", new_locations),
    }
    assert JOBS["priority_report"](spark, "unused", out_dir, **exports).count() == 200
    exports["geojson"] = write(
        tmp_path / "b.geojson",
        f'{{"features": [{make_geojson_feature("land", [make_bbox_ring(70, 10, 90, 35)])}]}}',
    )
    assert JOBS["map_markers"](spark, "unused", out_dir, **exports).count() == 200
    exports["old_master_csv"] = write_master_csv("old.csv", old_locations)
    assert_same_rows(
        JOBS["republish_from_exports"](spark, "unused", out_dir, **exports),
        [
            ("100000", "added", "D", "S", 4.0, False, True, False, True),
            ("100001", "moved", "E", "S", 3.99, True, False, True, True),
            ("100002", "renamed", "D", None, 3.98, True, True, True, True),
            ("100200", "displaced", "D", "S", 2.0, True, True, True, False),
        ],
    )
    expected_outputs = "heat_points map_markers priority_list severity_distribution top_districts top_states"
    assert sorted(os.listdir(out_dir)) == expected_outputs.split()
    with pytest.raises(NoMatchError):
        JOBS["republish_from_exports"](
            spark,
            "unused",
            out_dir,
            **exports | {"master_csv": write_master_csv("none.csv", {})},
        )


def test_jobs_apply_suggested_aliases_and_custom_weights(spark, tmp_path, out_dir):
    rows = [
        (
            n,
            "e.csv",
            at("2026-01-01"),
            "1-12-2025",
            "Dilli",
            district,
            "110001",
            "0",
            "0",
            "8",
        )
        for n, district in enumerate(["centrl", "Central", "Tuticorin"])
    ]
    data_dir = write_tables(
        tmp_path,
        enrolment_feed=rows,
        postal_directory=[(1, "110001", "CENTRAL", "S", "1", "1")],
    )
    write_csv(JOBS["district_alias_candidates"](spark, data_dir), f"{tmp_path}/fixes")
    overrides = {
        "model": {"feed_weights": {"enrolment": 2}},
        "aliases": {"state": {"Dilli": "Delhi"}},
    }
    settings_path = write(tmp_path / "settings.json", json.dumps(overrides))

    totals_df = JOBS["apply_name_fixes"](
        spark, data_dir, out_dir, settings=settings_path, fixes_csv=f"{tmp_path}/fixes"
    )
    assert_same_rows(
        totals_df,
        [("Delhi", "Central", 2, 1, 8.0), ("Delhi", "Thoothukkudi", 1, 0, 4.0)],
    )
    assert (
        spark.read.parquet(f"{out_dir}/corrected_records")
        .filter("row_id = 0")
        .first()
        .district
        == "Central"
    )
    assert collect_rows(
        JOBS["score_pincodes"](spark, data_dir, settings=settings_path)
    ) == [("110001", 12.0, 0.0)]
    assert {
        row.state
        for row in JOBS["clean_feed_rows"](
            spark, data_dir, settings=settings_path
        ).collect()
    } == {"Delhi"}
    loads = [
        JOBS["full_run"](spark, data_dir, out_dir, settings=path).first().EMA_i
        for path in (None, settings_path)
    ]
    assert loads == [6.0, 12.0]


def test_settings_round_trip_and_invalid_settings_raise_descriptive_errors(
    spark, tmp_path, out_dir
):
    write_settings(spark, Settings(), out_dir)
    assert (
        load_settings(spark, out_dir) == Settings()
        and len(list_part_files(out_dir)) == 1
    )
    invalid_settings = {
        "feed_wieghts": '{"model": {"feed_wieghts": {}}}',
        "each month": '{"model": {"month_weights": [1]}}',
    }
    for expected_error, text in invalid_settings.items():
        with pytest.raises(ZoneloadError, match=expected_error):
            load_settings(spark, write(tmp_path / f"{expected_error}.json", text))
