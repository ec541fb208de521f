"""Events made up for tests: few different values per field, so that ties and repeated rows are common."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq

from wayfarer.functions.schema import EVENT_COLUMNS

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
_TYPES = {"dateTime": pa.timestamp("us", "UTC"), "origDestinationDistance": pa.float32()}
_TYPES |= {c: pa.bool_() for c in ("isMobile", "isPackage", "isBooking")} | {c: pa.date32() for c in ("srchCi", "srchCo")}


def event(rng, **fields):
    day = dt.date(2026, 3, rng.randint(1, 6))
    row = dict.fromkeys(EVENT_COLUMNS, 1) | {
        "dateTime": START + dt.timedelta(seconds=20 * rng.randint(0, 2000)),
        "siteName": rng.randint(1, 2),
        "origDestinationDistance": rng.choice([0.0, -0.0, float("nan"), 5.5]),
        "userId": rng.choice([7, 7, 7, 1, 2, 3]),
        "isMobile": False,
        "isPackage": False,
        "isBooking": rng.random() < 0.3,
        "channel": rng.randint(0, 3),
        "srchCi": day,
        "srchCo": day + dt.timedelta(days=rng.randint(-1, 4)),
        "srchRmCnt": rng.randint(0, 2),
        "srchDestinationId": rng.randint(-1, 3),
        "hotelMarket": rng.randint(1, 3),
    }
    return row | fields


def write_events(rows, folder):
    """Write rows as the folder's event archive; every fifth row a second time."""
    table = pa.Table.from_pylist(rows + rows[::5], pa.schema([(c, _TYPES.get(c, pa.int32())) for c in EVENT_COLUMNS]))
    pa.fs.LocalFileSystem().create_dir(folder)
    pq.write_table(table, f"{folder}/hotel_events.parquet")
    return folder


def random_events(seed, n, folder, **fields):
    rng = random.Random(seed)
    return write_events([event(rng, **fields) for _ in range(n)], folder)
