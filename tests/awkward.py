"""A small synthetic dataset made up mostly of edge cases. All names and malformed text are fake."""

import csv
import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from curbline.schema import DROPOFF_POINT, PICKUP_POINT, TRACT_COLUMNS, TRIP_COLUMNS
from tests.support import csv_line, record, make_trip, write_dataset

# Dates around reporting period boundaries, a leap day, and the daylight saving transition.
DAYS = [
    datetime.fromisoformat(day)
    for day in (
        "2023-12-31 2024-01-01 2024-01-02 2024-01-31 2024-02-01 2024-02-29 2024-03-09 2024-03-10 "
        "2024-03-10 2024-03-31 2024-04-01 2024-04-11 2024-04-12 2024-04-14 2024-04-15 2024-04-28"
    ).split()
]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "02/30/2024 01:00:00 AM",
    "2/3/2024 5:30:00 PM",
    "2024-04-31T01:00:00",
]
COMPANIES = [
    "A",
    "a",
    "A ",
    "",
    "Café",
    "Café",
    'The "B", Ltd',
    "back\\",
    "long " * 120,
]


def write(output_dir: Path) -> str:
    rng = random.Random(7)
    return write_dataset(
        output_dir,
        taxi_trips=history(rng),
        trip_feed=feed(rng),
        trip_csv_lines=_generate_csv_lines(rng),
        trip_json_lines=_generate_json_lines(rng),
        trip_api_pages=_generate_api_log(rng),
        trip_api_pulls=_generate_api_pulls(rng),
    )


def history(rng: random.Random) -> list[dict]:
    trips = [make_trip(f"t{i}", **_generate_trip_values(rng)) for i in range(900)]
    trips.append(dict.fromkeys(TRIP_COLUMNS) | {"trip_id": ""})
    trips.append(
        make_trip(
            "before-1970", datetime(1969, 12, 31, 23, 50), datetime(1970, 1, 1, 0, 15)
        )
    )
    # One route has just enough duplicate trips to count as frequent; the other is one short.
    trips += [make_trip("copied", pickup=76, dropoff=None, seconds=601)] * 1001
    trips += [make_trip("nearly", pickup=70, dropoff=71)] * 1000
    trips += rng.sample(trips, 60)
    rng.shuffle(trips)
    return trips


def feed(rng: random.Random) -> list[dict]:
    records = []
    for feed_seq in rng.sample(range(-50, 5000), 400):
        values = _generate_trip_values(rng)
        start = values["start"] if isinstance(values["start"], datetime) else DAYS[0]
        delay = timedelta(seconds=rng.choice([-60, 600, 86_400, 86_401, 900_000]))
        trip_id = rng.choice(["t0", f"t{rng.randrange(60)}", f"f{rng.randrange(150)}"])
        records.append(record(feed_seq, trip_id, start + delay, **values))
    return records


def _generate_trip_values(rng: random.Random) -> dict:
    choice = rng.choice
    start = choice(DAYS) + timedelta(
        hours=choice([0, 2, 2, 6, 11, 12, 16, 20, 21, 23]),
        seconds=choice([0, 0, 899, 900, 1800, 3599]),
    )
    end = start + timedelta(minutes=choice([-15, 0, 0, 15, 30, 60, 1500]))
    values = {
        "start": start if rng.random() < 0.9 else choice(INVALID_TIMESTAMPS),
        "end": end if rng.random() < 0.9 else choice(INVALID_TIMESTAMPS),
        "taxi_id": choice(["shared", "shared", "shared", "", "x", "X", "y", "z"]),
        "seconds": choice([-5, 0, 59, 60, 300, 900, 1500, 3600, 3601, 90_000]),
        "miles": choice([-1.0, 0.0, 0.5, 0.5, 1.0, 1.0, 5.0, 10.0, 10.5]),
        "pickup": choice([76, 76, 8, 32, 3, 0, 500]),
        "dropoff": choice([76, 8, 8, 32, 3, 0, 9]),
        "fare": choice([-2.5, 0.0, 4.99, 5.0, 10.0, 10.00001, 20.0, 50.0, 9999.5]),
        "tips": choice([0.0, -0.0, 1.0]),
        "tolls": choice([0.0, 1.0]),
        "extras": 0.0,
        "payment_type": choice(["Cash", "CASH", "Cash ", "", "Card"]),
        "company": choice(COMPANIES),
        **{name: choice([1, 2, 2**40]) for name in TRACT_COLUMNS},
        **{
            name: 40 + rng.randrange(8) / 16 for name in (*PICKUP_POINT, *DROPOFF_POINT)
        },
    }
    return {
        name: value if rng.random() > 0.03 else None for name, value in values.items()
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_lines(
        n_lines: int, quoting: int = csv.QUOTE_MINIMAL, n_columns: int = 23
    ) -> list[str]:
        rows = [
            [*make_trip(f"c{n}", **_generate_trip_values(rng)).values(), "extra"]
            for n in range(n_lines)
        ]
        return [csv_line(row[:n_columns], quoting) for row in rows]

    header = csv_line(["", "Cab, masked", 'The "start"', *TRIP_COLUMNS[3:]])
    numeric_strings = [
        "n/a",
        "$12.50",
        "1,200",
        " 5",
        "+5",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "2.5",
        "2147483648",
    ]
    malformed = [
        csv_line(make_trip(seconds=text, fare=text).values())
        for text in numeric_strings
    ]
    edge_cases = [
        "",
        " ",
        "#note",
        "," * 22,
        header,
        *generate_lines(3, n_columns=22),
        *generate_lines(3, n_columns=24),
        *malformed,
    ]
    files = {
        "plain.csv": [header, *generate_lines(80), *edge_cases, *generate_lines(5) * 2],
        "2024/all quoted+50%.csv": [header, *generate_lines(30, csv.QUOTE_ALL)],
        "007": [
            header,
            csv_line(make_trip(pickup_census_tract=2**63, seconds=-(2**31)).values()),
        ],
        "narrow.csv": [
            csv_line(TRIP_COLUMNS[:22]),
            *generate_lines(3, n_columns=22),
            *generate_lines(2),
        ],
        "wide.csv": [header + ",extra", *generate_lines(3, n_columns=24)],
        "only-header.csv": [header],
        "no-header.csv": [None, *generate_lines(3)],
    }
    ids = count()
    return [
        {"line_id": next(ids), "file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in reversed(list(enumerate(lines, start=1)))
        if line is not None
    ]


def _generate_api_record(rng: random.Random) -> dict:
    fields = make_trip(
        f"j{rng.randrange(99)}",
        layout="%Y-%m-%dT%H:%M:%S",
        **_generate_trip_values(rng),
    )
    fields |= {
        "pickup_centroid_location": {"type": "Point", "coordinates": [-101.5, 39.25]},
        "dropoff_centroid_location": "POINT (1 2)",
        "Fare": rng.choice([True, [1], {"fare": 3}, 'said ": 5, twice']),
    }
    sampled_fields = rng.sample(list(fields.items()), len(fields) - 1)
    quote_numbers = rng.random() < 0.5
    return {
        k: str(v) if quote_numbers and type(v) in (int, float) else v
        for k, v in sampled_fields
    }


def _generate_json_lines(rng: random.Random) -> list[dict]:
    lines = [
        json.dumps(_generate_api_record(rng), ensure_ascii=n % 2 == 0)
        for n in range(80)
    ]
    lines += [
        lines[0],
        lines[1][:-9],
        lines[2] + lines[3],
        f"[{lines[4]}]",
        f"  {lines[5]}\t",
    ]
    lines += [
        "",
        "503",
        "null",
        "{}",
        '{"error":true}',
        '{"trip_id":null}',
        "{'trip_id':'q'}",
    ]
    lines.append(
        '{"trip_id":"n","fare":"n/a","tips":true,"tolls":[1],"trip_seconds":1.5,"":0}'
    )
    return [
        {"line_id": line_id, "file_name": f"records {line_id % 3}.json", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_api_log(rng: random.Random) -> list[dict]:
    def build_page(*invalid_items) -> str:
        return json.dumps(
            [_generate_api_record(rng), *invalid_items, _generate_api_record(rng)],
            indent=1,
        )

    log = []
    for response_id in rng.sample(range(1000), 90):
        successes = [
            (200, build_page()),
            (200, build_page()),
            (200, build_page(None, 5, "{}", [{}])),
            (200, "[]"),
        ]
        failures = [
            (200, build_page()[:-3]),
            (200, "{}"),
            (200, None),
            (500, build_page()),
            (None, None),
        ]
        status, body = rng.choice(successes + failures)
        log.append(
            {
                "response_id": response_id,
                "pull_id": rng.randrange(15),
                "page_offset": 2 * rng.randrange(4),
                "page_limit": rng.choice([2, 2, 2, 0, 3]),
                "fetched_at": DAYS[0],
                "http_status": status,
                "body": body,
            }
        )
    return log


def _generate_api_pulls(rng: random.Random) -> list[dict]:
    return [
        {
            "pull_id": pull_id,
            "endpoint": "https://trips.invalid/records.json"
            + rng.choice(["", "?city=1"]),
            "start_from": rng.choice([None, DAYS[0]]),
            "start_to": rng.choice([None, DAYS[-1]]),
            "first_offset": rng.choice([0, 0, 2]),
            "row_limit": rng.choice([None, None, 0, 3, 4, 2**63 - 1]),
            "page_limit": 2,
        }
        for pull_id in range(1, 18)
    ]
