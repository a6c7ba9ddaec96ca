"""Tables that streams keep up to date batch by batch."""

import datetime as dt

from patrolgrid.sources import keyed
from patrolgrid.streaming import reports


def test_a_batch_does_not_rewrite_the_whole_table(spark, tmp_path):
    root, batches, expected = str(tmp_path / "table"), 20, {}
    for b in range(batches):
        # Each batch brings ten new ids and a newer version, and an outdated one, of two ids of the batch before.
        rows = [(10 * b + i, b, b) for i in range(10)] + [(10 * b - 1, b, b), (10 * b - 2, -1, b)][:2 * (b > 0)]
        for id_, version, x in rows:
            expected[id_] = max(expected.get(id_, (-9, 0)), (version, x))
        df = spark.createDataFrame(rows, "id long, version int, x int")
        for _ in range(2):
            keyed.merge_batch(spark, root, df, b, ["id"], "version")
    written = sum(spark.read.parquet(f"{root}/v={b:09d}").count() for b in range(batches))
    assert written < 3 * 12 * batches
    for _ in range(2):
        table = keyed.merged_table(spark, root, ["id"], "version")
        assert {r["id"]: (r["version"], r["x"]) for r in table.collect()} == expected and table.count() == len(expected)


def test_daily_counts_follow_revisions_over_many_batches(spark, tmp_path):
    schema = "id long, updated_on timestamp_ntz, date string"
    at = lambda day: dt.datetime(2025, 1, day)
    for b in range(1, 11):
        # Id 0 moves on by a day with each batch; an old version of it and a new id arrive too.
        rows = [(0, at(b + 1), f"2025-01-{b:02d}T10:00:00.000"), (0, at(1), "2025-03-01T10:00:00.000"), (b, at(b), "2025-02-01 09:00:00")]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"b={b:02d}"))
    df = reports.daily_counts_stream(spark, str(tmp_path / "in" / "*" / "*.parquet"), spark.createDataFrame([], schema).schema,
                                     str(tmp_path / "out"))
    assert sorted(map(tuple, df.collect())) == [(dt.date(2025, 1, 10), 1), (dt.date(2025, 2, 1), 10)]
    state = [spark.read.parquet(str(p)).count() for p in (tmp_path / "out" / "state").glob("v=*")]
    assert len(state) == 10 and sum(state) < 40
