"""Small edge-case datasets with skewed keys, duplicate rows, identical coordinates and malformed text.

All data is synthetic, and the malformed files are corrupted on purpose.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import at, make_bbox_ring, make_geojson_feature, write_tables
from zoneload.config import FEEDS

SKEWED_PINCODE = "110001"
PINCODES = [
    SKEWED_PINCODE,
    "000000",
    "012345",
    *(str(prefix * 1000 + n) for prefix in (110, 560, 751) for n in range(2, 26)),
]

_EDGE_CASE_PINCODES = [
    "110001.0",
    "110 002",
    "PIN-560002",
    "PIN. 560002",
    "11000",
    "1100011",
    "",
    "NA",
    None,
    "١١٠٠٠١",
]
_EDGE_CASE_DATES = [
    "31-02-2025",
    "29-02-2024",
    "29/2/25",
    "03-25-2025",
    "01-01-1970",
    "31-12-9998",
    "5-6-1500",
    "45719",
    "",
    "NaN",
    None,
    " 7.8.2025 10:00",
    "7.8.25",
    "1-sEp-2024",
    "1-Sept-2024",
    "2025-1-5T00:00",
    "1-2/2025",
    "\t1-2-2025",
]
_EDGE_CASE_COUNTS = [
    "",
    None,
    "x",
    "12f",
    "inf",
    "1e999",
    "-2",
    "2.5",
    ".5",
    "5.",
    "1e1",
    " 007 ",
    "-0",
    "1,200",
    "\t3",
]
_STATES = [
    "Delhi",
    " DELHI\N{NO-BREAK SPACE}",
    "orissa",
    "Odisha",
    "SELECT",
    "100000",
    "Jammu & Kashmir",
    "jammu and kashmir",
    " ",
    "",
    "None",
    "none",
    None,
]
_DISTRICTS = [
    "Central",
    "Centrl",
    "CENTRAL ",
    "Cen-tral",
    "Éluru",
    "Eluru",
    "the nilgiris",
    "y.s.r. kadapa",
    "24 parganas",
    "***",
    "note " * 900,
    "N/A",
    None,
]


def make_feed_rows(n_count_columns: int, seed: int, n_rows: int = 1500) -> list[tuple]:
    """Generate skewed feed rows: a sixth are duplicates of one row, and about a third of the rest share a pincode."""
    rng = random.Random(seed)

    def maybe_inject_edge_case(edge_cases: list, default: str) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    def make_random_row() -> tuple:
        pincode = SKEWED_PINCODE if rng.random() < 1 / 3 else rng.choice(PINCODES)
        event_date = date(2023, 10, 1) + timedelta(
            rng.randrange(130 if pincode.endswith("7") else 850)
        )
        received_date = event_date + timedelta(
            rng.choice([-1, 0, 1, 1, 2, 7, 8, 14, 15, 100])
        )
        count_limit = 10 + 25 * (int(pincode) % 5) + 300 * (int(pincode) % 11 == 0)
        return (
            f"delivery_{received_date:%Y%m}.csv",
            at(f"{received_date}T{rng.choice(['00:00:00', '23:59:59'])}"),
            maybe_inject_edge_case(_EDGE_CASE_DATES, f"{event_date:%d-%m-%Y}"),
            rng.choice(_STATES),
            rng.choice(_DISTRICTS),
            maybe_inject_edge_case(_EDGE_CASE_PINCODES, pincode),
            *(
                maybe_inject_edge_case(
                    _EDGE_CASE_COUNTS, str(rng.randrange(count_limit))
                )
                for _ in range(n_count_columns)
            ),
        )

    duplicate_row = (
        "resent.csv",
        at("2025-06-02"),
        "01-06-2025",
        "Delhi",
        "Central",
        "560003",
        *["3"] * n_count_columns,
    )
    return [
        (row_id - 5, *(duplicate_row if row_id % 6 == 0 else make_random_row()))
        for row_id in range(n_rows)
    ]


def make_upload_rows() -> list[tuple]:
    header = "date,state,district,pincode,bio_age_5_17,bio_age_17_\n"
    valid_line = "01-12-2025,orissa,tuticorin,110001,4,5\n"
    quoted_csv = '"date","pincode",remarks\n"3/4/25",751002,"two\nlines, ""quoted"""\n4/4/25,751003,5" pipe\n'
    files = [
        (
            "plain.csv",
            header
            + valid_line
            + valid_line
            + "\n\r\n02-11-2025,NONE, Éluru ,560 002,x\n,,,,,\n",
        ),
        (
            "crlf (1).csv",
            (header + valid_line + "31-02-2025,Delhi,Central,110002,1,1").replace(
                "\n", "\r\n"
            ),
        ),
        ("50% a=b #1.csv", quoted_csv),
        (
            "_labels.csv",
            "pincode,Month,bio_age_17_\n110003,Dec,1\n110003,December,2\n110003,december,3\n110003,NA,4\n",
        ),
        (
            "both.csv",
            "Month,last_update,date,pincode,pincode\nJan,05-05-2025,06-06-2025,110004,110005\n",
        ),
        ("undated.csv", "state,pincode,bio_age_17_\nDelhi,110006,9\n"),
        ("dates only.csv", "date\n01-01-2025\nbad\n"),
        (
            "address.csv",
            'token,date,address,bio_age_17_\n1234567,1-1-2025,"1 lane, 560004",2\n7,1-1-2025,560005 x,3\n',
        ),
        ("no pincode.csv", "date,state\n01-01-2025,Delhi\n"),
        ("header only.csv", header),
        ("empty.csv", ""),
        ("blank.csv", "\n\r\n"),
        (
            "surplus.csv",
            header
            + valid_line
            + valid_line.replace("\n", ",\n")
            + "01-10-2025,Delhi\n",
        ),
        (
            "open.csv",
            header
            + valid_line
            + '01-10-2025,Delhi,"never closed,110001,1,1\n'
            + valid_line,
        ),
        ("open header.csv", 'date,"state\n' + valid_line),
        ("copy.csv.bak", header + valid_line),
        ("corrected.csv", header + valid_line * 3),
        ("broken later.csv", header + valid_line * 2),
        ("emptied.csv", header + valid_line),
        ("corrected.csv", header + '"'),
        ("corrected.csv", header + valid_line),
        ("broken later.csv", header + valid_line.replace("\n", ",extra\n")),
        ("emptied.csv", header),
        ("sent again.csv", (header + valid_line).replace("\n", "\r\n")),
    ]
    rows = [
        (
            file_id,
            "biometric",
            name,
            at("2025-01-01") + timedelta(days=(file_id + 1) // 2),
            text.encode("latin-1"),
        )
        for file_id, (name, text) in enumerate(files)
    ]
    enrolment_csv = b"age_18_greater,AGE_0_5,age_5_17,pincode,REPORT DATE\n1,2,3,110001.0,2025-03-01\n"
    return [
        *rows,
        rows[0],
        (-1, "enrolment", "plain.csv", at("2025-02-01"), enrolment_csv),
    ]


def make_directory_rows() -> list[tuple]:
    """Generate postal directory rows with most offices clustered around one town, many at identical coordinates."""
    rng = random.Random(7)
    edge_case_coords = [
        ("NA", "77"),
        ("0", "77"),
        ("28.6N", "77.2"),
        ("77.2", "28.6"),
        ("286139", "772090"),
        ("10", "75"),
        ("10", "70"),
        ("21", "81"),
        ("22", "82"),
        ("12", "96"),
        (" 28.5 ", "7.7e1"),
        (None, None),
        ("-0.0", "x"),
    ]
    rows = []
    for line_no in rng.sample(range(-50, 5000), 330):
        pincode = (
            SKEWED_PINCODE
            if rng.random() < 1 / 3
            else rng.choice([*PINCODES[:-4], " 42.0", "110 002", None])
        )
        nearby_coords = f"{rng.gauss(28.6, 0.25):.4f}", f"{rng.gauss(77.2, 0.25):.4f}"
        coords = rng.choice(
            [
                nearby_coords,
                nearby_coords,
                nearby_coords,
                ("28.5", "77.25"),
                rng.choice(edge_case_coords),
            ]
        )
        district = rng.choice(
            [
                "CENTRAL",
                "ÉLURU",
                ' "OLD", TOWN\\ ',
                "Y.S.R.\nKADAPA",
                "NOTE " * 900 + "X",
                "NA",
            ]
        )
        state = rng.choice(["DELHI", "Delhi", "ODISHA", "A/B é" * 80, None])
        rows.append((line_no, pincode, district, state, *coords))
    return rows


def make_directory_file_rows() -> list[tuple]:
    header = "pincode,district,statename,latitude,longitude\n"
    releases = [
        (
            "2025-03-01",
            "\N{BYTE ORDER MARK}"
            + header.upper()
            + "110001,A,B,0,1\n110001,É,,2,3\n110001,C,D,4,5\n",
        ),
        (
            "2025-01-01",
            ' Longitude,extra,PinCode ,District,StateName,Latitude\r\n7,"x,\ny",110001,OLDER,B,8\r\n',
        ),
        ("2025-02-01", header + "999001,FIRST,B,1,2\n999002,SHORT\n"),
        ("2025-02-01", header + "999001, TIE ,B,1N,2\n"),
        ("2025-04-01", header.replace("statename", "state") + "110002,A,B,1,2\n"),
        ("2025-04-01", header + "110002,A,B,1,2,3\n"),
        ("2025-04-01", header + '110002,"A,B,1,2\n'),
        ("2025-04-01", ""),
    ]
    return [
        (3 * n - 4, f"issue_{n}.csv", at(day), text.encode())
        for n, (day, text) in enumerate(releases)
    ]


def features() -> list[tuple]:
    """Return GeoJSON rows. The national boundary (not the first row) has a hole, an island in it and one offshore."""
    mainland = [
        [(70, 10), (94, 10), (94, 34), (82, 30), (70, 34)],
        make_bbox_ring(80, 20, 84, 24),
    ]
    return [
        (9, make_geojson_feature("Town", [make_bbox_ring(77, 28, 77.25, 29)])),
        (
            4,
            make_geojson_feature(
                "Nation",
                mainland,
                [make_bbox_ring(81.5, 21.5, 82.5, 22.5)],
                [make_bbox_ring(95, 8, 98, 14)[::-1]],
            ),
        ),
        (7, make_geojson_feature("North", [make_bbox_ring(70, 25, 94, 40)])),
        (20, make_geojson_feature(None, [[(0, 50), (0, 50), (1, 50), (1, 51)]])),
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    feeds = {
        f"{feed.name}_feed": make_feed_rows(len(feed.count_columns), seed)
        for seed, feed in enumerate(FEEDS)
    }
    return write_tables(
        data_dir,
        **feeds,
        feed_files=make_upload_rows(),
        postal_directory=make_directory_rows(),
        directory_files=make_directory_file_rows(),
        boundary_features=features(),
    )


def write_uniform_tables(data_dir: Path) -> str:
    """Write tie-breaking test data: 250 pincodes with one equal record each, one feed, one delivery and no boundary."""
    pincodes = random.Random(8).sample(range(110_000, 110_250), 250)
    coords = [
        ("28.5", "77"),
        ("-33", "-179.99"),
        ("-33", "179.99"),
        ("89.99", "10"),
        ("2861", "772"),
    ]
    return write_tables(
        data_dir,
        biometric_feed=[
            (
                n,
                "one.csv",
                at("2025-12-02"),
                "01-12-2025",
                "S",
                "D",
                str(pincode),
                "8",
                "0",
            )
            for n, pincode in enumerate(pincodes)
        ],
        postal_directory=[
            (key, str(key), f"D{key % 25}", f"S{key % 5}", *coords[key % 5])
            for key in pincodes
        ],
    )
