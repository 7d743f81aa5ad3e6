"""Due-task sections split the due tasks with no overlap and nothing missing."""

from pyspark.sql import functions as F

from dayloom.context import Context


def test_work_and_other_split_due_tasks(spark, small):
    ctx = Context(spark, small)
    due = ctx.tasks_with_projects.filter(F.col("due_date") <= F.col("local_date")).select("user_id", "as_of", "task_id")
    work = ctx.work_tasks.select("user_id", "as_of", "task_id")
    other = ctx.other_tasks.select("user_id", "as_of", "task_id")
    assert work.intersect(other).count() == 0
    union = work.unionByName(other)
    assert union.exceptAll(due).count() == 0 and due.exceptAll(union).count() == 0
    # Numbering restarts at 1 in every run and has no gaps.
    for df in (ctx.work_tasks, ctx.other_tasks, ctx.tomorrow_tasks):
        stats = df.groupBy("user_id", "as_of").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n"))
        assert stats.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
