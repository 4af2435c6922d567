"""Tests for upload job outputs and findings. All files are synthetic, and malformed ones are corrupted on purpose."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    read_csv_rows,
    list_part_files,
    collect_rows,
    write_tables,
)
from zoneload.plans.directory.issues import read_directory_files
from zoneload.plans.incremental.deliveries import append_deliveries
from zoneload.plans.incremental.reuploads import reupload_upsert
from zoneload.plans.uploads import cleaning
from zoneload.plans.uploads.audit import feed_file_audit
from zoneload.plans.uploads.cleaning import (
    clean_feed_files,
    clean_uploads,
    score_feed_files,
)
from zoneload.plans.uploads.files import read_uploads
from zoneload.plans.uploads.layouts import infer_feed_layouts, load_inferred_uploads
from zoneload.plans.uploads.recovery import (
    detect_pincode_columns,
    ingest_unmapped_files,
    salvage_feed_files,
)
from zoneload.session import session_setting
from zoneload.sources import csv_files

HEADER = "date,state,district,pincode,bio_age_5_17,bio_age_17_\n"


def write_upload_log(folder: Path, files: dict[str, str]) -> str:
    rows = [
        (n, "biometric", name, at("2025-01-01"), files[name].encode("latin-1"))
        for n, name in enumerate(files)
    ]
    return write_tables(folder, feed_files=rows)


def read_cleaned_parts(out_dir: str, name: str) -> list[str]:
    parts = list_part_files(f"{out_dir}/cleaned_files/feed=biometric/file_name={name}")
    assert {part.suffix for part in parts} == {".csv"}
    return [part.read_text(encoding="utf-8") for part in parts]


def read_findings(out_dir: str, name: str, *columns: str) -> set[tuple]:
    return {
        tuple(row[column] for column in columns)
        for row in read_csv_rows(f"{out_dir}/findings/{name}")
    }


def test_writes_cleaned_files_and_findings(spark, awkward_dir, out_dir):
    score_feed_files(spark, awkward_dir, out_dir)
    assert read_cleaned_parts(out_dir, "crlf (1).csv") == [
        "Month,state,district,pincode,bio_age_5_17,bio_age_17_\n"
        "December,Odisha,Thoothukkudi,110001,4,5\n"
        ",Delhi,Central,110002,1,1\n"
    ]
    assert read_cleaned_parts(out_dir, "50%25 a%3Db %231.csv") == [
        'Month,pincode,remarks\nApril,751002,"two\nlines, ""quoted"""\nApril,751003,"5"" pipe"\n'
    ]
    assert read_cleaned_parts(out_dir, "both.csv") == [
        "Month,date,pincode,pincode\nMay,06-06-2025,110004,110005\n"
    ]
    assert read_cleaned_parts(out_dir, "undated.csv") == [
        "state,pincode,bio_age_17_\nDelhi,110006,9\n"
    ]
    assert read_cleaned_parts(out_dir, "header only.csv") == [
        HEADER.replace("date", "Month")
    ]
    assert read_findings(out_dir, "skipped_uploads", "feed", "file_name", "reason") == {
        ("biometric", "empty.csv", "empty"),
        ("biometric", "blank.csv", "empty"),
        ("biometric", "open.csv", "open_quote"),
        ("biometric", "open header.csv", "open_quote"),
        ("biometric", "surplus.csv", "surplus_fields"),
        ("biometric", "broken later.csv", "surplus_fields"),
        ("demographics", "", "empty_folder"),
    }
    assert read_findings(out_dir, "unscored_files", "file_name", "reason") == {
        ("undated.csv", "no_month"),
        ("address.csv", "no_pincode"),
        ("dates only.csv", "no_pincode"),
        ("no pincode.csv", "no_pincode"),
    }


def test_rerun_overwrites_only_files_in_input(spark, tmp_path, out_dir):
    clean_feed_files(
        spark,
        write_upload_log(
            tmp_path / "1", {"a.csv": "pincode\n1\n2\n", "b.csv": "pincode\n3\n"}
        ),
        out_dir,
    )
    clean_feed_files(
        spark, write_upload_log(tmp_path / "2", {"a.csv": "pincode\n4\n"}), out_dir
    )
    assert read_cleaned_parts(out_dir, "a.csv") + read_cleaned_parts(
        out_dir, "b.csv"
    ) == ["pincode\n4\n", "pincode\n3\n"]


def test_rerun_rewrites_only_changed_output(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 2)
    long_csv = "pincode\n1\n2\n1\n2\n3\n"
    unchanged = {
        "a.csv": HEADER + "1-3-2025,,a,1\n",
        "bare.csv": HEADER,
        "lines.csv": 'a,b\n"1\n2",\n',
        "long.csv": long_csv,
    }
    files = unchanged | {
        "edited.csv": "pincode\n1\n",
        "cut.csv": long_csv,
        "reordered.csv": "pincode\n1\n2\n",
    }

    def list_parts_by_file() -> dict[str, list[Path]]:
        return {
            name: list_part_files(
                f"{out_dir}/cleaned_files/feed=biometric/file_name={name}"
            )
            for name in files
        }

    clean_feed_files(spark, write_upload_log(tmp_path / "1", files), out_dir)
    before = list_parts_by_file()
    before["edited.csv"][0].write_text("pincode\n9\n")
    before["cut.csv"][0].write_text("")
    clean_feed_files(
        spark,
        write_upload_log(tmp_path / "2", files | {"reordered.csv": "pincode\n2\n1\n"}),
        out_dir,
    )
    assert {
        name for name, after in list_parts_by_file().items() if after == before[name]
    } == set(unchanged)
    assert read_cleaned_parts(out_dir, "edited.csv") == ["pincode\n1\n"]
    assert read_cleaned_parts(out_dir, "reordered.csv") == ["pincode\n2\n1\n"]
    assert sorted(read_cleaned_parts(out_dir, "cut.csv")) == ["pincode\n1\n2\n"] * 2 + [
        "pincode\n3\n"
    ]


def test_cleaned_output_supports_arbitrary_file_names_and_bytes(spark, tmp_path):
    names = [
        ".csv",
        "_a.csv",
        "A.csv",
        "a.csv",
        "é:[1]{2}*?\\'\"+%20.csv",
        " a/..\n.csv",
    ]
    names += [
        f"{stem}.csv" for stem in ("x" * 246, "x" * 245 + "y", "#" * 90, "é" * 123)
    ]
    csv_body = "".join(f'110001,"x{chr(byte) * 2}"\n' for byte in range(256))
    data_dir = write_upload_log(
        tmp_path, dict.fromkeys(names, "pincode,Month\n" + csv_body)
    )
    assert collect_rows(score_feed_files(spark, data_dir).select("records")) == [
        (256 * len(names),)
    ]
    assert_same_rows(
        reupload_upsert(spark, data_dir).select("file_name", "records"),
        [(name, 256) for name in names],
    )


def test_scoring_ignores_but_preserves_files_from_previous_run(
    spark, tmp_path, out_dir
):
    for run_id, pincode in enumerate(("110001", "110002")):
        data_dir = write_upload_log(
            tmp_path / str(run_id), {f"{run_id}.csv": f"pincode,Month\n{pincode},Dec\n"}
        )
        assert collect_rows(
            score_feed_files(spark, data_dir, out_dir).select("pincode")
        ) == [(pincode,)]
    assert read_cleaned_parts(out_dir, "0.csv") == ["Month,pincode\nDec,110001\n"]


@pytest.mark.parametrize("records", [200, 203])
def test_splits_large_file_into_parts_with_headers(
    spark, tmp_path, out_dir, monkeypatch, records
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 10)
    text = "date,pincode\n" + "".join(
        f"1-1-2025,{110000 + n}\n" for n in range(records)
    )
    assert (
        score_feed_files(
            spark, write_upload_log(tmp_path, {"long.csv": text}), out_dir
        ).count()
        == records
    )
    parts = [part.splitlines() for part in read_cleaned_parts(out_dir, "long.csv")]
    assert {part[0] for part in parts} == {"Month,pincode"} and max(
        map(len, parts)
    ) == 11
    assert sorted(line for part in parts for line in part[1:]) == [
        f"January,{110000 + n}" for n in range(records)
    ]


def test_writes_new_local_output_in_single_pass_with_ordered_parts(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 1)
    files = {
        "long.csv": "pincode\n" + "".join(f"{n}\n" for n in range(12)),
        "lines.csv": 'a,b\n"1\n2",\n',
    }
    data_dir = write_upload_log(tmp_path / "data", files)
    existing_dir = tmp_path / "used"
    (existing_dir / "cleaned_files").mkdir(parents=True)
    for folder in (out_dir, str(existing_dir)):
        clean_uploads(read_uploads(spark, data_dir), folder, keep_others=False)
    assert read_cleaned_parts(out_dir, "long.csv") == [
        f"pincode\n{n}\n" for n in range(12)
    ]
    assert all(
        sorted(read_cleaned_parts(out_dir, name))
        == sorted(read_cleaned_parts(str(existing_dir), name))
        for name in files
    )


@pytest.fixture
def overwritten(monkeypatch) -> list[set[str]]:
    """Record the cleaned file names passed to Spark's writer on each ``_overwrite`` call."""
    calls = []
    original_overwrite = cleaning._overwrite

    def spy_overwrite(cleaned_df, *args) -> None:
        calls.append(
            {row.file_name for row in cleaned_df.select("file_name").collect()}
        )
        original_overwrite(cleaned_df, *args)

    monkeypatch.setattr(cleaning, "_overwrite", spy_overwrite)
    return calls


def test_appends_later_deliveries_without_overwriting_partitions(
    spark, tmp_path, out_dir, overwritten
):
    upload_log = [
        (n, "biometric", f"{n}.csv", at(f"2025-01-0{n}"), f"pincode\n{n}\n".encode())
        for n in (1, 2)
    ]
    append_deliveries(
        spark, write_tables(tmp_path / "data", feed_files=upload_log), out_dir
    )
    assert [read_cleaned_parts(f"{out_dir}/imports", f"{n}.csv") for n in (1, 2)] == [
        ["pincode\n1\n"],
        ["pincode\n2\n"],
    ]
    assert not overwritten


def test_overwrites_only_files_with_existing_output(
    spark, tmp_path, out_dir, monkeypatch, overwritten
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 2)
    long_csv = "pincode\n1\n2\n3\n4\n5\n"
    long_name = "x" * 250 + ".csv"

    def run_cleaning(run_id: str, *files: tuple) -> None:
        upload_log = [
            (n, feed, name, at("2025-01-01"), text.encode())
            for n, (feed, name, text) in enumerate(files)
        ]
        uploads_df = read_uploads(
            spark, write_tables(tmp_path / run_id, feed_files=upload_log * 2)
        )
        with session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"
        ):
            cleaning.write_cleaned_files(
                cleaning.clean_files(uploads_df), out_dir, keep_others=True
            )

    corrected_files = [
        ("biometric", "a.csv"),
        (None, "no feed.csv"),
        ("enrolment", long_name),
    ]
    run_cleaning(
        "1",
        ("biometric", "kept.csv", "pincode\n7\n"),
        *((*file, long_csv) for file in corrected_files),
    )
    new_files = {
        "long.csv": long_csv,
        "bare.csv": "pincode\n",
        "odd.csv": 'a,b\n"1\n2",NA\n,\n',
    }
    run_cleaning(
        "2",
        *((*file, "pincode\n9\n") for file in corrected_files),
        *(("biometric", *file) for file in new_files.items()),
    )

    for feed in ("enrolment", "__HIVE_DEFAULT_PARTITION__"):
        parts = Path(out_dir).glob(f"cleaned_files/feed={feed}/*/*")
        assert [part.read_text() for part in parts] == ["pincode\n9\n"]
    assert {
        name: read_cleaned_parts(out_dir, name)
        for name in ("a.csv", "kept.csv", *new_files)
    } == {
        "a.csv": ["pincode\n9\n"],
        "kept.csv": ["pincode\n7\n"],
        "long.csv": ["pincode\n1\n2\n", "pincode\n3\n4\n", "pincode\n5\n"],
        "bare.csv": ["pincode\n"],
        "odd.csv": ['a,b\n"1\n2",\n,\n'],
    }
    assert overwritten == [{name for _, name in corrected_files}]


def test_reads_raw_feed_directories(spark, tmp_path, out_dir):
    raw_dir = tmp_path / "raw"
    for folder in ("Biometric", "Enrolment", "other"):
        (raw_dir / folder).mkdir(parents=True)
    (raw_dir / "Biometric/march (1).csv").write_bytes(
        (HEADER + "1-3-2025,ORISSA,éluru,751001,1\n").encode("latin-1")
    )
    (raw_dir / "Biometric/notes.txt").write_text("not a feed file")
    (raw_dir / "Biometric/no bytes.csv").touch()
    (raw_dir / "Biometric/_b.csv").write_text("Month,pincode\nDec,110001\n")

    cleaned_df = clean_feed_files(spark, "unused", out_dir, raw_dir=str(raw_dir))
    assert_same_rows(
        cleaned_df,
        [
            (
                "biometric",
                "march (1).csv",
                "March",
                "Odisha",
                "Éluru",
                "751001",
                None,
                "1",
                None,
            ),
            ("biometric", "_b.csv", "Dec", None, None, "110001", None, None, None),
        ],
    )
    assert read_findings(out_dir, "skipped_uploads", "feed", "reason") == {
        ("biometric", "empty"),
        ("enrolment", "empty_folder"),
        ("demographics", "empty_folder"),
    }
    status_df = feed_file_audit(spark, "unused", str(raw_dir)).select(
        "file_name", "status"
    )
    expected = {
        "march (1).csv": "ok",
        "_b.csv": "ok",
        "notes.txt": "not_csv",
        "no bytes.csv": "empty",
    }
    assert dict(status_df.collect()) == expected


def test_skips_only_cleaned_lines_with_extra_fields(spark, out_dir):
    partition_dir = Path(out_dir, "cleaned_files/feed=biometric/file_name=edited.csv")
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0").write_text(
        "pincode,Month,bio_age_17_\n110001,Dec\n110002,Dec,1,\n110003,Dec,2\n"
    )
    scores_df = score_feed_files(
        spark, "unused", out_dir, cleaned_dir=f"{out_dir}/cleaned_files"
    )
    assert_same_rows(
        scores_df.select("pincode", "records", "EMA_i"),
        [("110001", 1, 0.0), ("110003", 1, 1.08)],
    )


def test_salvage_writes_valid_records_and_quarantines_malformed_lines(
    spark, awkward_dir, out_dir
):
    valid_df = (
        salvage_feed_files(spark, awkward_dir, out_dir)
        .filter("status = 'kept'")
        .drop("status")
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/salvaged_records").select(valid_df.columns),
        valid_df,
    )
    quarantine = {
        row.file_name: row
        for row in spark.read.parquet(f"{out_dir}/quarantined_lines").collect()
    }
    assert set(quarantine) == {"surplus.csv", "open.csv", "broken later.csv"}
    assert quarantine["surplus.csv"][2:] == (
        2,
        "surplus_fields",
        "01-12-2025,orissa,tuticorin,110001,4,5,",
    )


def test_pincode_detection_requires_match_rate_above_ten_percent(spark, tmp_path):
    text = "tenth,more\n" + "110001,110001\n" * 10 + "x,near 110001\n" + "x\n" * 89
    result_df = detect_pincode_columns(
        spark, write_upload_log(tmp_path, {"a.csv": text})
    )
    assert_same_rows(
        result_df.drop("feed", "file_name"),
        [(1, "tenth", 10, 0.1, False), (2, "more", 11, 0.11, True)],
    )


def test_reports_files_without_pincodes(spark, awkward_dir, out_dir):
    ingest_unmapped_files(spark, awkward_dir, out_dir)
    assert read_findings(out_dir, "files_without_pincodes", "file_name") == {
        ("dates only.csv",),
        ("no pincode.csv",),
    }


def test_reports_rejected_directory_issues(spark, awkward_dir, out_dir):
    read_directory_files(spark, awkward_dir, out_dir)
    assert read_findings(
        out_dir, "rejected_issues", "file_name", "reason", "absent_columns"
    ) == {
        ("issue_4.csv", "absent_columns", "statename"),
        ("issue_5.csv", "surplus_fields", ""),
        ("issue_6.csv", "open_quote", ""),
        ("issue_7.csv", "empty", "pincode district statename latitude longitude"),
    }


DAYS = [date(2025, 1, 5) + timedelta(3 * n) for n in range(20)]
NONSTANDARD_LAYOUTS = {
    "renamed.csv": (
        "Report Date,STATE,District Name,PIN Code,BIO AGE 5-17,17+",
        lambda day, n: f"{day:%d/%m/%Y},Odisha,Puri,7510{n:02d},{n},{2 * n}",
        "d/M/yyyy",
    ),
    "month first.csv": (
        HEADER.strip(),
        lambda day, n: f"{day:%m/%d/%Y},Odisha,Puri,7510{n:02d},{n},{2 * n}",
        "M/d/yyyy",
    ),
    "opaque.csv": (
        "adults,c2,c3,c4,c5,children",
        lambda day, n: f"{2 * n},PURI,7510{n:02d},odisha,{day:%Y%m%d},{n}",
        "yyyyMMdd",
    ),
    "decoys.csv": (
        "last_update,token_no,day,state,district,address,bio_age_5_17,bio_age_17_",
        lambda day, n: f'pending,{9000000 + n},{45662 + 3 * n},Odisha,Puri,"{n} lane, 7510{n:02d}",{n},{2 * n}',
        "serial",
    ),
}


def test_loads_identical_records_from_different_layouts(spark, tmp_path):
    files = {
        name: "\n".join([header, *(format_line(day, n) for n, day in enumerate(DAYS))])
        for name, (header, format_line, _) in NONSTANDARD_LAYOUTS.items()
    }
    data_dir = write_upload_log(
        tmp_path,
        files | {"standard.csv": HEADER + "01-02-2025,Odisha,Puri,751001,1,2\n"},
    )

    layouts = infer_feed_layouts(spark, data_dir).collect()
    formats = {
        row.file_name: row.date_format for row in layouts if row.standard_name == "date"
    }
    assert formats == {
        name: date_format for name, (_, _, date_format) in NONSTANDARD_LAYOUTS.items()
    }
    assert {row.column_name for row in layouts if row.standard_name is None} == {
        "last_update",
        "token_no",
    }

    expected = [
        (
            name,
            n + 1,
            day,
            f"{day:%B}",
            "Odisha",
            "Puri",
            f"7510{n:02d}",
            0.0,
            float(n),
            2.0 * n,
            3.9 * n,
        )
        for name in NONSTANDARD_LAYOUTS
        for n, day in enumerate(DAYS)
    ]
    assert_same_rows(load_inferred_uploads(spark, data_dir).drop("feed"), expected)


def test_infers_layouts_of_sample_uploads(spark, sample_dir):
    mappings = {
        (row.column_name, row.standard_name)
        for row in infer_feed_layouts(spark, sample_dir).collect()
    }
    expected = {
        "REPORT DATE": "date",
        "txn_date": "date",
        "PIN Code": "pincode",
        "postal_code": "pincode",
    }
    expected |= {
        "address": "pincode",
        "Month": "Month",
        "last_update": None,
        "token_no": None,
        "remarks": None,
    }
    assert mappings and mappings == {
        (name, expected.get(name, name.lower())) for name, _ in mappings
    }
    loaded_df = load_inferred_uploads(spark, sample_dir)
    assert (
        loaded_df.dropna(subset=["pincode", "Month"]).count() > 0.9 * loaded_df.count()
    )


def test_infers_layouts_of_edge_case_uploads(spark, awkward_dir):
    loaded_df = load_inferred_uploads(spark, awkward_dir).select(
        "file_name", "txn_day", "pincode", "score"
    )
    assert_same_rows(
        loaded_df,
        [
            ("address.csv", date(2025, 1, 1), "560004", 2.4),
            ("address.csv", date(2025, 1, 1), "560005", 3.6),
            ("both.csv", date(2025, 6, 6), "110004", 0.0),
            ("plain.csv", date(2025, 3, 1), "110001", 7.6),
        ],
    )
