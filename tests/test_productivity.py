"""The productivity model must score activity names that it never saw in training."""

import datetime as dt

from pyspark.sql import functions as F

from dayloom.operators.productivity import accuracy, productivity_score_model, scored_rows

# Made-up categories with their usual scores; one name in ten departs from them.
USUAL = {"Coding": 2, "Mail": 0, "Games": -2}


def test_unseen_names_are_scored_better_than_by_the_most_frequent_score(spark):
    day = dt.date(2024, 1, 15)
    rows = [
        (user, day, i, f"{category} tool {i}", category, 1 if i % 10 == 0 else score)
        for category, score in USUAL.items()
        for i in range(40)
        for user in range(1 + i % 3)
    ]
    rows.append((9, day, 0, "Unscored", "Mail", None))
    table = spark.createDataFrame(
        rows, "user_id long, report_date date, row_pos int, activity string, category string, productivity int"
    )
    split = scored_rows(table).groupBy("activity").agg(F.countDistinct("held_out").alias("sides"))
    assert split.filter("sides > 1").count() == 0

    held = productivity_score_model(table)
    found = accuracy(held).first()
    frequent = held.groupBy("productivity").count().agg(F.max("count")).first()[0] / found["rows"]
    assert found["rows"] > 20
    assert found["accuracy"] > max(frequent + 0.2, 0.75)
