"""Edge-case rows for the rules' boundary conditions. All data, including the malformed strings, is synthetic."""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.fleets import FLEETS, Fleet
from flagfall.sources.tables import table_path
from tests.builders import NOON, seconds_after, raw_row

TEN_AM = datetime(2023, 1, 1, 10)
TIMESTAMP_CASES = {
    "2023-01-01 10:00:00": TEN_AM,
    "2023-01-01T10:00:00": TEN_AM,
    "2023-01-01 10:00:00.9": TEN_AM,
    "2023-01-01T10:00:00-05:00": TEN_AM,
    "2023-01-01 10:00:00\nmeter log " + "x" * 5000: TEN_AM,
    "2023-01-01 10:00:0x": TEN_AM,
    "2023-01-01 10:00:007": TEN_AM,
    "2023-1-1 10:0:0.555": TEN_AM,
    "2023-1-1 1:1:1+1:30": datetime(2023, 1, 1, 1, 1, 1),
    "2023-6-5 1:2:3": datetime(2023, 6, 5, 1, 2, 3),
    "2023-3-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "1969-12-31 23:59:30": datetime(1969, 12, 31, 23, 59, 30),
    **dict.fromkeys(
        [
            None,
            "",
            "no signal",
            "2023-01-01",
            "2023-01-01 10:00",
            "2023-01-01 10:00   ",
            "2023-01-01 10:00:  ",
            "2023-01-01t10:00:00",
            "2023-01-01  1:00:00",
            " 2023-01-01 1:00:00",
            "+2023-1-01 10:00:00",
            "12023-1-01 10:00:00",
            "2023-02-30 10:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 23:59:60",
            "01/20/2023 10:00:00",
            "0000-00-00 00:00:00",
            "0000-01-01 00:00:00",
            "２０２３-01-01 10:00:00",
        ]
    ),
}

EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.5,
    -0.0,
    0.0,
    0.5,
    1.0,
    1.5,
    50.0,
    50.01,
)

CSV_FILES = {
    "reordered é.csv": [
        'FARE_AMOUNT,remarks,"LPEP_dropoff_datetime",lpep_pickup_datetime,fare_amount,,PULocationID,trip_distance',
        '7.5,"one, two",2023-03-01 12:10:00,"2023-03-01 12:00:00",99,x, +4 ,1e0',
        '"1,20",,, 2023-03-01 12:00:00 ,1,,4.0,NaN,surplus,fields',
        "",
        "   ",
        ",,,",
        '.5,"'
        + "long, " * 3000
        + '",2023-03-02 12:10:00,2023-03-02 12:00:00,,,99999999999999999999,2.',
        "1d",
        'FARE_AMOUNT,remarks,"LPEP_dropoff_datetime",lpep_pickup_datetime,fare_amount,,PULocationID,trip_distance',
    ],
    "_both/fleets:*.csv": [
        "lpep_pickup_datetime,lpep_dropoff_datetime,tpep_pickup_datetime,tpep_dropoff_datetime,n,x",
        '2023-02-30 10:00:00,"",2023-06-01 10:00:00,2023-6-1 10:10:00,-1,1',
        '2023-02-28 10:00:00,"",2023-06-01 10:00:00,2023-06-01 10:10:00,+2,NaN',
    ],
    "half a pair.csv": [
        "tpep_pickup_datetime,lpep_dropoff_datetime",
        "2023-06-01 10:00:00,2023-06-01 10:10:00",
    ],
    "blank header.csv": [
        "",
        "tpep_pickup_datetime,tpep_dropoff_datetime",
        "2023-06-01 10:00:00,2023-06-01 10:10:00",
    ],
}


def _trip_rows(fleet: Fleet) -> Iterator[dict]:
    def make_row(*args, **changes) -> dict:
        return raw_row(*args, fleet=fleet, **changes)

    for text in TIMESTAMP_CASES:
        yield make_row(text, source_file="")
        yield make_row(source_file="A.csv", **{fleet.dropoff_column: text})
    for distance, fare in product(EDGE_CASE_NUMBERS, repeat=2):
        yield make_row(
            trip_distance=distance,
            fare_amount=fare,
            passenger_count=fare,
            tip_amount=distance,
        )
    for count in EDGE_CASE_NUMBERS * 2:
        yield make_row(
            datetime(2001, 1, 1),
            passenger_count=count,
            pulocationid=None,
            vendorid=None,
        )
    for boundary, offset in product(
        ["01-01", "01-08", "03-01", "04-01", "06-01", "07-01", "11-01", "12-01"],
        (-1, 0),
    ):
        timestamp = seconds_after(offset, datetime.fromisoformat(f"2023-{boundary}"))
        yield make_row(
            timestamp,
            fare_amount=60.0,
            trip_distance=0.6,
            source_file=f"{boundary}/{offset}",
            delivered_at=timestamp,
        )
    for delay in (-0.5, 0, 72 * 3600, 72 * 3600 + 0.5):
        yield make_row(delivered_at=seconds_after(delay), pulocationid=-7)
    for gap in (0, 900, 1801, 3599, 3600, 3601, 4200, 4201):
        yield make_row(
            seconds_after(gap, datetime(2023, 4, 30, 23, 50)),
            pulocationid=2**40,
            dolocationid=2**40,
        )

    charged_at = datetime(2023, 4, 25)
    for location_id in (None, 3):
        charge = make_row(
            seconds_after(77),
            pulocationid=location_id,
            fare_amount=33.0,
            delivered_at=charged_at,
        )
        yield from [charge] * 2
        for delay in (-1, 0, 336 * 3600, 336 * 3600, 336 * 3600 + 1):
            yield charge | {
                "fare_amount": -33.0,
                "delivered_at": seconds_after(delay, charged_at),
            }

    # Clusters of near-duplicate trips around a month boundary and the DST gap, delivered out of order.
    rng = random.Random(fleet.name)
    for centre, _ in product(
        [datetime(2023, 9, 1), datetime(2023, 3, 12, 2)], range(120)
    ):
        pickup = seconds_after(rng.randrange(-1200, 1200), centre)
        delivery = NOON + timedelta(days=rng.randrange(300))
        yield make_row(
            pickup,
            rng.randrange(-50, 400),
            pulocationid=5,
            dolocationid=5,
            delivered_at=delivery,
        )


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    edge_case_rows = {
        **{fleet.table: list(_trip_rows(fleet)) for fleet in FLEETS},
        "yellow_resent_trips": [
            raw_row(source_file="A.csv", delivered_at=datetime(2020, 1, 1)),
            raw_row(
                "unreadable", source_file="A.csv", delivered_at=datetime(2020, 1, 2)
            ),
        ],
        "taxi_zones": [
            {
                "locationid": -7,
                "borough": "",
                "zone_name": ' back\\slash, "quoted"\nand split ',
                "service_zone": " ",
            },
            {
                "locationid": 2**40,
                "borough": None,
                "zone_name": "null",
                "service_zone": "NA",
            },
        ],
        "trip_csv_lines": [
            {"file_name": name, "line_no": 10 * index - 5, "line_text": line}
            for name, lines in CSV_FILES.items()
            for index, line in reversed(list(enumerate(lines)))
        ],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(table_path(source_dir, name))
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, table_path(target_dir, name))
