"""Check each job's edge cases against hand-calculated results for a few synthetic rows.

If a month has a single record with ``n`` adults enrolled, its load is ``n / (3 + 1/3) = 0.3 n``.
"""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_bbox_ring,
    make_geojson_feature,
    write_tables,
)
from zoneload.catalog import JOBS

A = "110001"
B = "110002"
C = "110003"
D = "560001"
# Z-scores for one large load (ABOVE) alongside two or five equal smaller loads (BELOW).
ABOVE_2, BELOW_2 = sqrt(2), -1 / sqrt(2)
ABOVE_5, BELOW_5 = sqrt(5), -1 / sqrt(5)


def make_enrolment_row(
    pincode,
    txn_date,
    adults=10,
    received="2026-01-01",
    state="Delhi",
    district="Central",
) -> tuple:
    return (
        "e.csv",
        at(received),
        txn_date,
        state,
        district,
        pincode,
        "0",
        "0",
        str(adults),
    )


def make_biometric_row(pincode, txn_date, children, state="Delhi") -> tuple:
    return (
        "b.csv",
        at("2026-01-01"),
        txn_date,
        state,
        "Central",
        pincode,
        str(children),
        "0",
    )


def add_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, *enrolments: tuple, **tables):
        rows_by_table = {
            table: add_row_ids(rows)
            for table, rows in (tables | {"enrolment_feed": enrolments}).items()
        }
        return JOBS[name](spark, write_tables(tmp_path, **rows_by_table))

    return run_job


def test_delivery_quality(run):
    rows = [
        make_enrolment_row(A, "1-3-2025", received="2025-03-08T23:59:59"),
        make_enrolment_row(A, "2-3-2025", "x", received="2025-03-10"),
        make_enrolment_row(
            A, "3-3-2025", received="2025-03-02T23:59:59", state="Select"
        ),
        make_enrolment_row("11000", "31-2-2025", ""),
        make_enrolment_row(None, "1-1-2020"),
    ]
    expected = (
        "enrolment",
        "e.csv",
        5,
        3,
        2,
        1,
        2,
        1,
        1,
        1,
        date(2025, 3, 1),
        date(2025, 3, 3),
    )
    assert_same_rows(run("delivery_quality", *rows), [expected])


def test_name_variants(run):
    rows = [
        make_enrolment_row(A, "no day", state=state)
        for state in ("ORISSA", " delhi", "Select", "", None)
    ]
    assert_same_rows(
        run(
            "name_variants",
            *rows,
            biometric_feed=[make_biometric_row(A, "1-1-2025", 1, "ORISSA")],
        ),
        [
            ("state", "ORISSA", "Odisha", "replaced", 2, 2),
            ("state", " delhi", "Delhi", "reformatted", 1, 1),
            ("state", "Select", None, "nulled", 1, 1),
            ("state", "", None, "nulled", 1, 1),
            ("district", "Central", "Central", "unchanged", 6, 2),
        ],
    )


def test_state_conflicts_with_a_tied_vote(run):
    votes = [
        (A, "Goa"),
        (A, "BIHAR"),
        (A, None),
        (B, "delhi"),
        (B, "Goa"),
        (C, "Goa"),
        (D, "Goa"),
    ]
    directory = [
        (pincode, "X", state, "1", "1")
        for pincode, state in ((A, "GOA"), (B, "DELHI"), (C, "NA"))
    ]
    rows = [
        make_enrolment_row(pincode, "1-1-2025", state=state) for pincode, state in votes
    ]
    assert_same_rows(
        run("state_conflicts", *rows, postal_directory=directory),
        [(A, "bihar", "goa", 1, 0.5)],
    )


def test_age_mix(run):
    rows = [
        make_enrolment_row(A, "1-1-2025", 2),
        make_enrolment_row(B, "31-1-2025", 3),
        make_enrolment_row(A, "1-2-2025", 4, state=None),
    ]
    assert_same_rows(
        run("age_mix", *rows, biometric_feed=[make_biometric_row(A, "9-1-2025", 7)]),
        [
            (
                "Delhi",
                "Central",
                date(2025, 1, 1),
                3,
                0.0,
                0.0,
                5.0,
                7.0,
                0.0,
                0.0,
                0.0,
            ),
            ("", "Central", date(2025, 2, 1), 1, 0.0, 0.0, 4.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_header_drift(run):
    files = [
        ("a.csv", 1, b"old\n"),
        ("a.csv", 2, b'pincode,"date",Note\n'),
        ("b.csv", 3, b'pincode,date,Note\n"'),
    ]
    files += [("c.csv", 4, b'date,"open'), ("d.txt", 5, b"other\n")]
    uploads = [
        ("biometric", name, at(f"2025-01-0{day}"), content)
        for name, day, content in files
    ]
    missing_columns = "state|district|bio_age_5_17|bio_age_17_"
    expected = (
        "biometric",
        "pincode|date|Note",
        2,
        at("2025-01-02"),
        at("2025-01-03"),
        missing_columns,
        "Note",
        True,
    )
    assert_same_rows(run("header_drift", feed_files=uploads), [expected])


def test_copied_uploads(run):
    files = [
        ("z.csv", b"h\n1\n2\n"),
        ("crlf.csv", b"h\r\n1\r\n\r\n2"),
        ("turned.csv", b"h\n2\n1\n"),
    ]
    files += [("bare.csv", b"h\n"), ("bare too.csv", b"h\n")]
    uploads = [
        ("biometric", name, at("2025-01-01"), content) for name, content in files
    ]
    duplicates_df = run(
        "copied_uploads", feed_files=[*uploads, ("enrolment", *uploads[0][1:])]
    )
    assert_same_rows(
        duplicates_df.select("file_name", "copy_of", "records"),
        [("crlf.csv", "z.csv", 2)],
    )


def test_duplicate_impact(run):
    rows = [
        make_enrolment_row(A, "1-12-2025", adults) for adults in ("10", "10.0", "1e1")
    ]
    assert_same_rows(
        run(
            "duplicate_impact",
            *rows,
            make_enrolment_row(B, "1-12-2025", 25),
            make_enrolment_row(C, "1-12-2025"),
        ),
        [
            (A, 3, 2, -BELOW_2, 3.0, BELOW_2, False),
            (B, 1, 0, -BELOW_2, 7.5, ABOVE_2, True),
            (C, 1, 0, -ABOVE_2, 3.0, BELOW_2, False),
        ],
    )


def test_weight_scenarios(run):
    rows = [make_enrolment_row(pincode, "1-11-2025", 25) for pincode in (B, C)]
    enrolment_scores = [
        ("base", 5.625, BELOW_2),
        ("equal_feeds", 5.625, -BELOW_2),
        ("flat_months", 7.5, -BELOW_2),
    ]
    enrolment_scores.append(("undamped", 6.25, BELOW_2))
    assert_same_rows(
        run(
            "weight_scenarios",
            *rows,
            biometric_feed=[make_biometric_row(A, "1-12-2025", 10)],
        ),
        [
            ("base", A, 6.75, ABOVE_2, "High", False),
            ("equal_feeds", A, 4.5, -ABOVE_2, "Moderate", True),
            ("flat_months", A, 6.75, -ABOVE_2, "Moderate", True),
            ("undamped", A, 7.5, ABOVE_2, "High", False),
            *(
                (scenario, pincode, load, z, "Moderate", False)
                for scenario, load, z in enrolment_scores
                for pincode in (B, C)
            ),
        ],
    )


def test_priority_list_changes(run):
    enrolments = [(A, 2024, 20), (B, 2024, 10), (B, 2025, 20), (C, 2025, 10)]
    rows = [
        make_enrolment_row(pincode, f"1-12-{year}", adults)
        for pincode, year, adults in enrolments
    ]
    directory = [(pincode, "X", "S", "1", "1") for pincode in (A, B, C)]
    assert_same_rows(
        run("priority_list_changes", *rows, postal_directory=directory),
        [
            (A, "S", "left", 1, None, 1.0, None),
            (B, "S", "stayed", 2, 1, -1.0, 1.0),
            (C, "S", "entered", None, 2, None, -1.0),
        ],
    )


def test_spike_requires_five_baseline_days_within_four_weeks(run):
    series = {
        A: ([1, 2, 3, 4, 5], 29, 13),
        B: ([2, 3, 4, 5], 6, 99),
        C: ([1, 2, 3, 4, 5], 30, 99),
    }
    series[D] = ([1, 2, 3, 4, 5], 6, 12)
    rows = [
        make_enrolment_row(pincode, f"{day}-1-2025")
        for pincode, (days, _, _) in series.items()
        for day in days
    ]
    rows += [
        make_enrolment_row(pincode, f"{day}-1-2025", adults)
        for pincode, (_, day, adults) in series.items()
    ]
    assert_same_rows(
        run("daily_spikes", *rows), [(A, date(2025, 1, 29), 13.0, 5, 10.0, 3.0)]
    )


def test_trend_requires_six_months(run):
    months = {A: range(1, 7), B: range(1, 6)}
    rows = [
        make_enrolment_row(pincode, f"1-{month}-2024", 10 * month)
        for pincode in months
        for month in months[pincode]
    ]
    trends_df = run("load_trend", *rows, make_enrolment_row(B, "31-12-2023"))
    assert_same_rows(trends_df, [(A, 6, 10.5, 3.0, 75.0), (B, 5, 9.0, None, None)])


def test_reporting_gap_requires_thirty_days(run):
    rows = [
        make_enrolment_row(A, "1-10-2025"),
        make_enrolment_row(A, "31-10-2025", 0),
        make_enrolment_row(A, "1-12-2025"),
        make_enrolment_row(B, "2-12-2025"),
    ]
    assert_same_rows(
        run("reporting_gaps", *rows),
        [
            (A, date(2025, 11, 1), date(2025, 11, 30), 30, False),
            (A, date(2025, 12, 2), date(2025, 12, 31), 30, True),
        ],
    )


def test_records_are_late_from_the_eighth_of_the_next_month(run):
    rows = [
        make_enrolment_row(pincode, "31-1-2025", received="2025-02-07T23:59:59")
        for pincode in (A, B)
    ]
    rows += [
        make_enrolment_row(A, "1-1-2025", adults, received="2025-02-08")
        for adults in (1, 0)
    ]
    assert_same_rows(
        run("late_data_restatement", *rows), [(A, date(2025, 1, 1), 1, 2, 3.0, 2.75)]
    )


def test_tier_transitions(run):
    rows = [
        make_enrolment_row(A, "1-11-2025", 60),
        make_enrolment_row(B, "1-11-2025"),
        make_enrolment_row(C, "1-11-2025"),
    ]
    assert_same_rows(
        run(
            "tier_transitions",
            *rows,
            make_enrolment_row(B, "1-12-2025", 1000),
            make_enrolment_row(D, "1-2-2023"),
        ),
        [
            (date(2024, 2, 1), "Moderate", "Unscored", 1, 1.0),
            (date(2025, 11, 1), "Unscored", "High", 1, 1 / 3),
            (date(2025, 11, 1), "Unscored", "Moderate", 2, 2 / 3),
            (date(2025, 12, 1), "High", "Moderate", 1, 1.0),
            (date(2025, 12, 1), "Moderate", "High", 1, 0.5),
            (date(2025, 12, 1), "Moderate", "Moderate", 1, 0.5),
        ],
    )


def test_pincode_recovery_requires_a_unique_match(run):
    raw_pincodes = ["PIN. 110001", "11000", "1100022", "56001.0", "11001", "x"]
    rows = [make_enrolment_row(pincode, "1-1-2025") for pincode in raw_pincodes]
    rows += [
        make_enrolment_row("11001", "1-1-2025", district=None),
        make_enrolment_row("11001", "no day"),
    ]
    directory = [
        (A, "CENTRAL", "S", "1", "1"),
        (B, " central", "S", "1", "1"),
        (D, "OTHER", "S", "1", "1"),
    ]
    assert_same_rows(
        run("recover_rejected_pincodes", *rows, postal_directory=directory).drop(
            "feed", "lost_score"
        ),
        [
            (0, "110001", 1, A),
            (1, "11000", 2, None),
            (2, "1100022", 1, B),
            (3, "56001", 0, None),
            (4, "11001", 1, A),
            (5, "", 0, None),
            (6, "11001", 0, None),
        ],
    )


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory) -> str:
    """Write tables for six scored pincodes: ``A`` has load 18 and the others 3. Only ``A`` and ``B`` are mapped."""
    adults = {A: 60, B: 10, C: 10, D: 10, "110005": 10, "751001": 10}
    directory = [
        (A, "CENTRAL", "DELHI", "20", "80"),
        (A, "LATER", "DELHI", "21", "81"),
        (B, None, "DELHI", "19.5", "82"),
        (C, "CENTRAL", "DELHI", "50", "80"),
        (D, "NORTH", "GOA", "28.6N", "77"),
        ("110005", "CENTRAL", "DELHI", "0", "0"),
        ("999999", "IDLE", "GOA", "20", "80"),
    ]
    areas = {
        "country": make_bbox_ring(70, 10, 90, 35),
        "wide": make_bbox_ring(79, 19, 83, 51),
        "touching": make_bbox_ring(80, 15, 81, 25),
    }
    return write_tables(
        tmp_path_factory.mktemp("town"),
        enrolment_feed=add_row_ids(
            make_enrolment_row(pincode, "1-12-2025", count)
            for pincode, count in adults.items()
        ),
        postal_directory=add_row_ids(directory),
        boundary_features=add_row_ids(
            (make_geojson_feature(name, [ring]),) for name, ring in areas.items()
        ),
    )


EXPECTED_TOWN_RESULTS = {
    "area_rollup": [
        ("district", "DELHI", "CENTRAL", 2, 1, 21.0, 40.0, A),
        ("district", "GOA", "NORTH", 1, 0, 3.0, -20.0, D),
        ("state", "DELHI", "", 3, 1, 24.0, 20.0, A),
        ("state", "GOA", "", 1, 0, 3.0, -20.0, D),
        ("nation", "", "", 4, 1, 27.0, 10.0, A),
    ],
    "demand_concentration": [
        ("DELHI", 3, 24.0, 60 / 144, 0.75),
        ("GOA", 1, 3.0, 0.0, 1.0),
    ],
    "zone_rollup": [
        (1, "wide", 3, 1, 24.0, -BELOW_5),
        (2, "touching", 0, 0, 0.0, None),
    ],
    "heat_grid": [(20, 80, 1, ABOVE_5, ABOVE_5), (19, 82, 1, BELOW_5, BELOW_5)],
    "heat_surface": [
        (y + north, x + east, weight, weight * z)
        for y, x, z in ((80, 320, ABOVE_5), (78, 328, BELOW_5))
        for north, row in enumerate(
            [(0.25, 0.5625, 0.25), (0.5625, 1.0, 0.5625), (0.25, 0.5625, 0.25)], -1
        )
        for east, weight in enumerate(row, -1)
    ],
    "pincode_coverage": [
        (A, "mapped", 2, ABOVE_5),
        (B, "mapped", 1, BELOW_5),
        (C, "outside", 1, BELOW_5),
        (D, "bad_position", 1, BELOW_5),
        ("110005", "no_position", 1, BELOW_5),
        ("751001", "unlisted", 0, BELOW_5),
        ("999999", "no_demand", 1, None),
    ],
    "locate_unmatched_pincodes": [
        (C, BELOW_5, 2, 19.75, 81.0, "DELHI"),
        ("110005", BELOW_5, 2, 19.75, 81.0, "DELHI"),
        (D, BELOW_5, 0, None, None, None),
        ("751001", BELOW_5, 0, None, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_TOWN_RESULTS)
def test_town_dataset_produces_expected_results(spark, town_dir, name):
    assert_same_rows(JOBS[name](spark, town_dir), EXPECTED_TOWN_RESULTS[name])
