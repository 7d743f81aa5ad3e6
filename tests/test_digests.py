"""Digests, the outbox and restartable backfills on the smallest landed data."""

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from dayloom import jobs
from dayloom.context import Context
from dayloom.plans import outbox
from dayloom.plans.sections import EMPTY_TABLE, empty_section_placeholders


def test_one_digest_per_run_and_every_placeholder(spark, small):
    ctx = Context(spark, small)
    runs = ctx.runs
    a = ctx.agenda_digests
    j = ctx.journal_digests
    assert a.count() == runs.filter("kind = 'agenda'").count()
    assert j.count() == runs.filter("kind = 'journal'").count()
    assert a.groupBy("user_id", "as_of").count().filter("count > 1").count() == 0
    p = empty_section_placeholders(ctx.sections)
    assert p.count() == runs.filter("kind = 'agenda'").count() * 5 + runs.filter("kind = 'journal'").count() * 3
    empty = p.filter("is_empty and section = 'work_tasks'").select("content").distinct().collect()
    assert [r["content"] for r in empty] in ([], ["No Tasks for Work Today"])
    empty_time = p.filter("is_empty and section = 'time'").select("content").distinct().collect()
    assert [r["content"] for r in empty_time] in ([], [EMPTY_TABLE])
    # Counts agree with the sections they summarise.
    today = ctx.events_today.groupBy("user_id", "as_of").count()
    joined = a.join(today, ["user_id", "as_of"], "left").filter(F.coalesce("count", F.lit(0)) != F.col("today_events"))
    assert joined.count() == 0


def test_run_without_any_data_gets_all_placeholders(spark, small):
    ctx = Context(spark, small)
    # A made-up run for a member id with no rows in any table.
    ghost = spark.createDataFrame(
        [(424242, "agenda", dt.datetime(2026, 10, 20, 12, 30), "America/Los_Angeles", dt.date(2026, 10, 20),
          dt.datetime(2026, 10, 20, 7), dt.datetime(2026, 10, 21, 7), dt.datetime(2026, 10, 22, 7), "Home", 1)],
        ctx.runs.schema,
    )
    g = Context(spark, small, runs=ghost)
    rows = empty_section_placeholders(g.sections).collect()
    assert sorted(r["section"] for r in rows) == sorted(["today_events", "work_tasks", "tomorrow_events", "tomorrow_tasks", "other_tasks"])
    assert all(r["is_empty"] for r in rows)
    d = g.agenda_digests.collect()
    assert len(d) == 1 and "No Tasks elsewhere Today" in d[0]["html"] and d[0]["subject"].startswith("'s Daily Agenda for Tue Oct-20")


@pytest.fixture(scope="module")
def reference_outbox(spark, small):
    path = tempfile.mkdtemp(prefix="dayloom-test-outbox-")
    rows = jobs.outbox_write(spark, small, path).collect()
    return path, rows


def test_outbox_rerun_is_identical_and_leaves_other_partitions(spark, small, reference_outbox):
    path, first = reference_outbox
    assert len(first) == Context(spark, small).runs.count()
    again = jobs.outbox_write(spark, small, path).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    # Rewriting one partition replaces it whole and leaves the others alone.
    msgs = outbox.read_outbox(spark, path)
    day = msgs.select("local_date").first()["local_date"]
    one = msgs.filter((F.col("kind") == "agenda") & (F.col("local_date") == day)).withColumn("subject", F.lit("rewritten"))
    kept = msgs.filter(~((F.col("kind") == "agenda") & (F.col("local_date") == day))).count()
    # Collected first: the rewrite must not read the files it replaces.
    rewritten = one.collect()
    outbox.write_outbox(spark.createDataFrame(rewritten, one.schema), path)
    after = outbox.read_outbox(spark, path)
    assert after.filter(F.col("subject") == "rewritten").count() == len(rewritten)
    assert after.count() == kept + len(rewritten)


def test_backfill_resumes_without_loss_or_repeats(spark, small, scratch, reference_outbox, monkeypatch):
    full = spark.createDataFrame(reference_outbox[1], outbox.read_outbox(spark, reference_outbox[0]).schema)
    kw = dict(outbox_path=f"{scratch}/outbox", state_path=f"{scratch}/state", batch_size=20)
    write, calls = outbox.write_outbox, []

    def stopped(msgs, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped in the second batch")
        write(msgs, path)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(outbox, "write_outbox", stopped)
        jobs.digest_backfill_resume(spark, small, **kw)
    assert 0 < outbox.read_outbox(spark, kw["outbox_path"]).count() < full.count()
    resumed = jobs.digest_backfill_resume(spark, small, **kw)
    assert resumed.exceptAll(full).count() == 0 and full.exceptAll(resumed).count() == 0
    assert resumed.groupBy("kind", "user_id", "as_of").count().filter("count > 1").count() == 0


def test_backfill_windows_with_one_state_folder(spark, small, scratch):
    """A second window is not taken for the first, and one without requests gives no rows."""
    kw = dict(outbox_path=f"{scratch}/o", state_path=f"{scratch}/s")
    assert jobs.digest_backfill_resume(spark, small, window=("2020-01-01", "2020-01-02"), **kw).count() == 0
    jobs.digest_backfill_resume(spark, small, window=("2026-11-05 00:00:00", "2026-11-05 12:00:00"), **kw)
    lo, hi = "2026-10-25 00:00:00", "2026-10-26 00:00:00"
    got = jobs.digest_backfill_resume(spark, small, window=(lo, hi), **kw)
    ctx = Context(spark, small)
    req = ctx.landed.digest_requests.filter((F.col("requested_at") >= lo) & (F.col("requested_at") < hi))
    parts = req.join(ctx.runs, ["user_id", "kind", "as_of"]).select("kind", "local_date").distinct()
    want = ctx.runs.join(parts, ["kind", "local_date"], "left_semi")
    assert got.count() == want.count()
    assert got.select("kind", "user_id", "as_of").exceptAll(want.select("kind", "user_id", "as_of")).count() == 0


def test_backfill_builds_the_messages_of_all_batches_in_one_pass(spark, scratch):
    rows = [(user, kind, f"2026-01-0{day} 06:00:00") for user in (1, 2) for kind in ("agenda", "journal") for day in (1, 2, 3)]
    requests = spark.createDataFrame(rows, "user_id long, kind string, as_of string").withColumn("as_of", F.col("as_of").cast("timestamp"))
    runs, built = requests.withColumn("local_date", F.to_date("as_of")), []

    def build(wanted):
        built.append(wanted.count())
        return wanted.select("*", *[F.lit("x").alias(c) for c in outbox.OUTBOX_COLUMNS[4:]])

    requests = requests.withColumn("requested_at", F.col("as_of"))
    for until, expected in (("2026-01-03", [8]), ("2026-01-03", [8])):  # the second call finds all finished
        args = (spark, build, runs, requests, ("2026-01-01", until), f"{scratch}/outbox", f"{scratch}/state")
        assert len(outbox.backfill(*args, batch_size=1)) == 4 and built == expected
    assert outbox.read_outbox(spark, f"{scratch}/outbox").count() == 8
