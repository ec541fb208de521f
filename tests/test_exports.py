"""What leaves the archive: the anonymised export and the topic keyed by user."""

import hashlib
import hmac
import random
from collections import Counter, defaultdict

import pytest

from tests.event_rows import event, write_events
from tests.helpers import norm, rows_of
from wayfarer.functions.schema import EVENT_COLUMNS
from wayfarer.operators.anonymise import PLACE
from wayfarer.operators.messages import keyed_by_user
from wayfarer.plans import jobs


def blanked(rows, k):
    """The rule for home locations, step by step over plain rows."""
    rows = [dict(r, origDestinationDistance=norm(r["origDestinationDistance"])) for r in rows]
    open_rows = rows
    for level in (3, 2, 1):
        users = defaultdict(set)
        for r in open_rows:
            users[tuple(r[c] for c in PLACE[:level])].add(r["userId"])
        open_rows = [r for r in open_rows if len(users[tuple(r[c] for c in PLACE[:level])]) < k]
        for r in open_rows:
            r[PLACE[level - 1]] = None
            r["origDestinationDistance"] = None
    too_few = len({r["userId"] for r in open_rows}) < k
    return [r for r in rows if not (too_few and r["userLocationCountry"] is None)]


@pytest.mark.parametrize("users, k", [(0, 5), (4, 5), (40, 5), (40, 3), (300, 5)])
def test_export_blanks_rare_homes(spark, scratch, users, k):
    rng = random.Random(users + k)
    homes = [dict(zip(PLACE, (rng.choice([1, 1, 1, 2, 3, 4]), rng.randint(1, 3), rng.randint(1, 6)))) for _ in range(users)]
    folder = write_events([event(rng, userId=u, **homes[u]) for u in range(users) for _ in range(rng.randint(1, 3))], scratch)
    source = [r.asDict() for r in spark.read.parquet(f"{folder}/hotel_events.parquet").collect()]
    expected = blanked(source, k)
    for r in expected:
        r["userId"] = hmac.new(b"made up for this test", str(r["userId"]).encode(), hashlib.sha256).hexdigest()
    found = jobs.anonymised_archive_export(spark, folder, k, "made up for this test")
    assert found.columns == ["userToken" if c == "userId" else c for c in EVENT_COLUMNS]
    found = found.collect()
    assert rows_of(found) == rows_of([[r[c] for c in EVENT_COLUMNS] for r in expected])
    shared = defaultdict(set)
    for r in found:
        shared[tuple(r[c] for c in PLACE)].add(r.userToken)
    assert all(len(tokens) >= k for tokens in shared.values())


def test_exports_without_secret_have_different_tokens(spark, sf0001):
    first, second = (jobs.anonymised_archive_export(spark, sf0001).select("userToken").distinct() for _ in range(2))
    assert first.count() == second.count() > 0 and first.intersect(second).count() == 0


def test_topic_keyed_by_user(spark, sf0001):
    source = {(r.partition, r.offset): r for r in jobs.avro_decode(spark, sf0001).select("partition", "offset", "userId").collect()}
    records = {(r.partition, r.offset): r for r in jobs.topic_batch_scan(spark, sf0001).collect()}
    found = jobs.topic_keyed_by_user(spark, sf0001).collect()
    assert len(found) == len(records) == len({(r.source_partition, r.source_offset) for r in found})
    partitions, users = defaultdict(list), defaultdict(set)
    for r in found:
        at = r.source_partition, r.source_offset
        assert (bytes(r.value), r.timestamp) == (bytes(records[at].value), records[at].timestamp)
        assert bytes(r.key) == str(source[at].userId).encode() and r.topic == "hotel-events-by-user"
        partitions[r.partition].append((r.offset, r.timestamp, *at))
        users[bytes(r.key)].add(r.partition)
    assert set(partitions) <= set(range(6)) and all(len(p) == 1 for p in users.values())
    for rows in partitions.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
    if len(users) >= 1000:
        assert max(Counter(p for (p,) in users.values()).values()) <= 2 * len(users) / 6


def test_offsets_do_not_depend_on_chunks(spark, sf0001):
    records = jobs.topic_batch_scan(spark, sf0001)
    found = [rows_of(keyed_by_user(records, "t", 2, seconds).select("partition", "offset", "source_partition", "source_offset").collect()) for seconds in (1, 10**6)]
    assert found[0] == found[1]
