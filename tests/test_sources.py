"""Tests for readers and writers. The malformed files are synthetic test data."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    make_bbox_ring,
    read_csv_rows,
    make_geojson_feature,
    make_df,
    collect_rows,
)
from zoneload.errors import MalformedFileError, MissingColumnsError
from zoneload.plans.directory.master import build_geo_master, load_master, write_master
from zoneload.plans.maps.boundary import boundary_edges
from zoneload.session import session_setting
from zoneload.sources import folders
from zoneload.sources.csv_tables import read_csv, select_required, write_csv
from zoneload.sources.exports import read_scores, write_scores
from zoneload.sources.folders import Folder, Journal

SPARK_ERRORS = (PySparkException, Py4JJavaError)
DIRECTORY_SCHEMA = "line_no long, pincode string, district string, statename string, latitude string, longitude string"


def write(path: Path, text: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


@pytest.mark.parametrize(
    "alphabet",
    ['aé ,"\\#\t', 'aé ,"\\\n', 'a,"\r\n', "a\r", "a\0\x1a\x85\N{BYTE ORDER MARK}"],
)
def test_csv_round_trip_preserves_special_characters(spark, out_dir, alphabet):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) or None for _ in range(1000)
    ]
    rows = [(a, b, "k") for a, b in zip(texts[::2], texts[1::2])]
    write_csv(
        make_df(spark, rows, "a string, b string, c string").repartition(3), out_dir
    )
    assert_same_rows(read_csv(spark, out_dir, ["a", "b", "c"]).drop("line_no"), rows)


def test_directory_csv_preserves_line_order_across_splits(
    spark, tmp_path, out_dir, caplog
):
    lines = "".join(
        f"office {n},{n % 50},D{n},S,{int(n >= 1000)},77,ignored\r\n"
        for n in range(3000)
    )
    header = "\N{BYTE ORDER MARK}Office, PinCode ,District,StateName,LATITUDE,Longitude,pincode\r\n"
    path = write(tmp_path / "directory.csv", header + lines)
    with session_setting(
        spark, "spark.sql.files.maxPartitionBytes", "7000"
    ), caplog.at_level("INFO", "zoneload"):
        master_df = build_geo_master(spark, "unused", out_dir, directory_csv=path)
    assert_same_rows(
        master_df, [(str(n % 50), f"D{n}", "S", 1.0, 77.0) for n in range(1000, 1050)]
    )
    assert "directory_rows=3000, master_rows=50" in caplog.text


def test_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="statename, longitude"):
        build_geo_master(
            spark,
            "unused",
            directory_csv=write(
                tmp_path / "d.csv", "pincode,district,state,latitude\n"
            ),
        )
    with pytest.raises(MissingColumnsError, match="district"):
        load_master(
            spark, write(tmp_path / "m.csv", "pincode,state,latitude,longitude\n")
        )
    df = make_df(spark, [(1, 2)], "` Pin.Code ` int, other int")
    assert collect_rows(select_required(df, ["pin.code"], "the table")) == [(1,)]


def test_write_master_overwrites_and_round_trips(spark, out_dir):
    write_master(
        make_df(spark, [(1, "999999", "OLD", "S", "1", "1")], DIRECTORY_SCHEMA), out_dir
    )
    rows = [
        (1, "007", ' A, "B"\n', None, "28.6N", "1e-7"),
        (2, "110001", "É", "S ", "12.345678901234567", "-77"),
    ]
    master_df = write_master(make_df(spark, rows, DIRECTORY_SCHEMA), out_dir)
    assert_same_rows(load_master(spark, f"{out_dir}/geo_master"), master_df)
    assert sorted(row["pincode"] for row in read_csv_rows(f"{out_dir}/geo_master")) == [
        "007",
        "110001",
    ]


def test_score_export_is_sorted_descending_and_round_trips(spark, many_tasks, out_dir):
    rng = random.Random(2)
    rows = [(f"{n:06d}", rng.random() * 1e3, rng.gauss(0, 1)) for n in range(300)]
    write_scores(
        make_df(spark, rows, "pincode string, EMA_i double, z_score double"), out_dir
    )
    lines = [
        line
        for part_file in sorted(Path(out_dir).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]
    assert [tuple(json.loads(line).values()) for line in lines] == sorted(
        rows, key=lambda row: -row[2]
    )
    assert sorted(collect_rows(read_scores(spark, out_dir))) == rows


def test_read_scores_normalises_numeric_pincodes_in_json_array(spark, tmp_path):
    records = [
        {"pincode": pincode, "EMA_i": 1, "z_score": -0.5}
        for pincode in (110001, 12345, 560001.0, " 751001 ")
    ]
    scores_df = read_scores(
        spark, write(tmp_path / "scores.json", "\n" + json.dumps(records, indent=4))
    )
    assert collect_rows(scores_df) == [
        (pincode, 1.0, -0.5) for pincode in ("110001", "012345", "560001", "751001")
    ]


def test_read_scores_raises_on_missing_or_malformed_file(spark, tmp_path):
    for path in (
        str(tmp_path / "absent.json"),
        write(tmp_path / "cut.json", '{"pincode": "110001", "EMA_i": 1.'),
    ):
        with pytest.raises(SPARK_ERRORS):
            read_scores(spark, path).collect()


def test_boundary_edges_reads_geojson_feature_collection(spark, tmp_path):
    features = [
        make_geojson_feature("land", [[(0.1, 0), (1, 0), (1, 1)]]),
        make_geojson_feature(
            "zone", [make_bbox_ring(0, 0, 1, 1)], [make_bbox_ring(2, 2, 3, 3)]
        ),
    ]
    collection = json.dumps(
        {"type": "FeatureCollection", "features": list(map(json.loads, features))},
        indent=1,
    )
    edges = collect_rows(
        boundary_edges(spark, "unused", write(tmp_path / "shapes.geojson", collection))
    )
    assert (len(edges), edges[0]) == (11, (0, 0, 0, 0, 0.1, 0.0, 1.0, 0.0, True))
    assert edges[-1] == (1, 1, 0, 3, 2.0, 3.0, 2.0, 2.0, False)
    with pytest.raises(SPARK_ERRORS, match="not a GeoJSON FeatureCollection"):
        boundary_edges(
            spark, "unused", write(tmp_path / "one.geojson", features[0])
        ).collect()


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ('110010,"D,S,1,2\n', "never closed"),
        ("110010,NORTH,EAST,S,28.6,77\n", "more fields"),
    ],
)
def test_build_geo_master_raises_on_malformed_directory_csv(
    spark, tmp_path, line, fault
):
    valid_lines = [f"{110000 + n},D,S,1,2\n" for n in range(1000)]
    text = "".join(
        [
            "pincode,district,statename,latitude,longitude\n",
            *valid_lines[:10],
            line,
            *valid_lines[10:],
        ]
    )
    with pytest.raises(MalformedFileError, match=f"{fault}.*110010"):
        build_geo_master(
            spark, "unused", directory_csv=write(tmp_path / "directory.csv", text)
        )


def test_only_files_with_multiline_fields_are_read_unsplit(spark, tmp_path):
    write(tmp_path / "parts/plain.csv", "a,b\n" + "1,2\n" * 5000)
    write(tmp_path / "parts/with a break.csv", 'a,b\n"x\ny",3\n')
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        rows = read_csv(spark, str(tmp_path / "parts"), ["a"]).collect()
    assert [row.a for row in sorted(rows)] == ["1"] * 5000 + ["x\ny"]
    assert len({row.line_no.file_block_start for row in rows}) >= 4


def test_journal_preserves_order_across_pages_and_caches_full_pages(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(folders, "NOTES_PER_PAGE", 2)
    writer, reader, fresh_reader = (
        Journal(spark, f"{out_dir}/_commits") for _ in range(3)
    )
    entries = [f"note-{number}" for number in range(25, 0, -1)]
    for num_written, entry in enumerate(entries):
        assert reader.notes() == entries[:num_written]
        writer.append(entry)
    assert fresh_reader.notes() == entries

    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    assert (reader.notes(), listed_paths) == (entries, [f"{out_dir}/_commits_12"])
