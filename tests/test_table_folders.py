"""Tables may be single files or folders of files; jobs return the same rows for both."""

import pytest
from tests.helpers import spark_rows

from wayfarer import session
from wayfarer.plans import jobs


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    root = session.new_work_dir(spark, "test-folders")
    for name in ("hotel_events", "topic_messages"):
        session.table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    jobs.index_stream_sink,
    jobs.stream_dedup_retries,
    jobs.stream_index_idempotent,
    jobs.stream_index_job,
    jobs.stream_quarantine_bad_payloads,
    jobs.topic_keyed_by_user,
    jobs.topic_starting_offsets,
])
def test_folder_gives_the_rows_of_the_file(spark, sf0001, folders, job):
    found = spark_rows(job(spark, folders))
    assert found and found == spark_rows(job(spark, sf0001))
