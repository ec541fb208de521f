"""The command-line runner lists the jobs and writes a job's result."""

from wayfarer.__main__ import available, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available()) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_a_job_writes_its_result(spark, sf0001, scratch):
    assert main(["events_per_hour", sf0001, "--output", f"{scratch}/hourly"]) == 0
    written = spark.read.parquet(f"{scratch}/hourly")
    assert written.columns == ["hour", "events"]
    assert written.agg({"events": "sum"}).first()[0] == spark.read.parquet(f"{sf0001}/hotel_events.parquet").count()
