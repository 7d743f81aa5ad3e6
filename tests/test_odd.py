"""The whole digest plan on tables with nulls, repeated rows and repeated keys."""

from pyspark.sql import functions as F

from dayloom.context import Context


def test_one_message_per_run_on_odd_tables(spark, odd):
    ctx = Context(spark, odd)
    msgs = ctx.messages
    runs = ctx.runs.count()
    assert runs > 0
    assert msgs.count() == runs
    assert msgs.groupBy("kind", "user_id", "as_of").count().filter("count > 1").count() == 0
    assert msgs.filter(F.col("html_body").isNull() | F.col("subject").isNull()).count() == 0
