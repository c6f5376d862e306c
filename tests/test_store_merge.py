"""Merging daily values replaces keys and never duplicates them."""

from cartpulse.plans.store_merge import merge_values, read_store, report_store_merge


def test_rerun_and_backfill(spark, sf001, tmp_path):
    store = str(tmp_path / "values")
    first = sorted(report_store_merge(spark, sf001, store).collect())
    again = sorted(report_store_merge(spark, sf001, store).collect())
    assert first == again
    keys = [(r.metric, r.date) for r in first]
    assert len(keys) == len(set(keys))
    # a rerun of one day with a corrected value (made up for the test)
    fix = spark.createDataFrame([("reg", first[0].date if first[0].metric == "reg" else 20261005, 999)],
                                "metric string, date bigint, value bigint")
    merge_values(fix, store)
    after = {(r.metric, r.date): r.value for r in read_store(spark, store).collect()}
    assert len(after) == len(keys)
    assert after[("reg", fix.first().date)] == 999
