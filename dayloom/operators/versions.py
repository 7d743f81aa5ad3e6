"""Current state from landed versions: events and open tasks.

Landed rows are versions of a keyed entity.  The current state is the
version with the greatest ordering key among rows seen so far; exact repeated
rows count once.  Because "greatest" is an order-free merge, the result does
not depend on landing order, batching or replays.

Two forms are offered:

* ``current_*``: the state as of one cutoff (or of everything landed).
* ``*_intervals``: for every key, the intervals ``[valid_from, valid_to)`` of
  landing time during which each winner was current.  A run at instant ``t``
  sees the interval containing ``t``, so thousands of runs share one pass over
  the versions instead of each re-aggregating them.

For tables that persist between runs, ``*_states`` condenses one batch of landed
rows to a row per key, and ``merged_*`` gives the current state over any number of
batches: the same whatever the batches' cut, order and repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_KEY = ["user_id", "calendar_id", "event_id"]
EVENT_COLUMNS = [
    "user_id",
    "calendar_id",
    "event_id",
    "updated",
    "fetched_at",
    "status",
    "summary",
    "description",
    "location",
    "start",
    "end",
    "recurrence",
    "cal_zone",
]
TASK_KEY = ["user_id", "task_id"]
TASK_COLUMNS = [
    "user_id",
    "task_id",
    "changed_at",
    "content",
    "project_id",
    "item_order",
    "priority",
    "due_date",
    "label_ids",
]
TASK_ALL = TASK_COLUMNS + ["checked", "is_deleted"]
ITEM_ALL = [
    "user_id",
    "calendar_id",
    "event_id",
    "fetched_at",
    "updated",
    "status",
    "summary",
    "description",
    "location",
    "start",
    "end",
    "recurrence",
    "cal_zone",
]


def _distinct_by_key(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Exact repeats removed, hash-partitioned by ``key``.

    Partitioning on the key first lets the distinct, the per-key aggregate and
    any per-key window run in that one exchange.
    """
    return df.select(*cols).repartition(*key).dropDuplicates()


def _winner_struct(order: list[str], cols: list[str]) -> F.Column:
    rest = [c for c in cols if c not in order]
    return F.struct(*[F.col(c) for c in order + rest])


def current_events(items: DataFrame, cutoff=None, columns: list[str] | None = None) -> DataFrame:
    """Current events: per (user, calendar, event) the version with the greatest
    ``updated``, then ``fetched_at``; cancelled winners are dropped.

    ``cutoff`` (an instant) keeps only rows landed at or before it.
    ``version_count`` counts the distinct rows seen for the key.  With ``columns``
    only the key and these are read, and nothing is counted.
    """
    if cutoff is not None:
        items = items.filter(F.col("fetched_at") <= F.lit(cutoff).cast("timestamp"))
    if columns is not None:
        order = ["updated", "fetched_at"]
        cols = [c for c in ITEM_ALL if c in {*EVENT_KEY, *order, "status", *columns}]
        best = items.groupBy(*EVENT_KEY).agg(F.max(_winner_struct(order, cols)).alias("w"))
        return best.filter(F.col("w.status") != "cancelled").select(*[f"w.{c}" for c in cols])
    rows = _distinct_by_key(items, EVENT_KEY, ITEM_ALL)
    agg = rows.groupBy(*EVENT_KEY).agg(
        F.max(_winner_struct(["updated", "fetched_at"], ITEM_ALL)).alias("w"),
        F.count(F.lit(1)).cast("int").alias("version_count"),
    )
    return agg.filter(F.col("w.status") != "cancelled").select(
        *[F.col(f"w.{c}").alias(c) for c in EVENT_COLUMNS], "version_count"
    )


def event_states(items: DataFrame) -> DataFrame:
    """What a batch says of each event: the ``newest`` version and a digest of every version ``seen``.

    An event has few versions, so their digests fit one row.
    """
    instants = [F.unix_micros(c).alias(c) for c in ("updated", "fetched_at")]  # JSON would cut them to milliseconds
    row = F.struct(*instants, *[c for c in ITEM_ALL if c not in ("updated", "fetched_at")])
    return items.groupBy(*EVENT_KEY).agg(
        F.max(_winner_struct(["updated", "fetched_at"], ITEM_ALL)).alias("newest"),
        F.collect_set(F.unhex(F.md5(F.to_json(row)))).alias("seen"),
    )


def merged_events(states: DataFrame) -> DataFrame:
    """Current events, as :func:`current_events` gives them, from the states of any batches."""
    merged = states.groupBy(*EVENT_KEY).agg(
        F.max("newest").alias("w"), F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("version_count")
    )
    return merged.filter(F.col("w.status") != "cancelled").select(*[f"w.{c}" for c in EVENT_COLUMNS], "version_count")


def event_intervals(items: DataFrame, columns: list[str] | None = None, together: list[str] | None = None) -> DataFrame:
    """Per event key, each winner with the landing-time interval it is current in.

    Columns: the event columns, ``version_count`` (distinct rows seen by then),
    ``valid_from`` and ``valid_to`` (null = still current).  Cancelled winners
    are kept so a run inside a cancellation interval sees no event.

    With ``columns``, only those winner columns are carried and no version
    count is kept: repeated rows cannot change a maximum, so the exact-repeat
    removal (a shuffle of whole rows, long descriptions included) is skipped
    and only the needed columns cross the shuffle.  They are then brought together by
    ``together`` (by default the event key), columns that are equal in all versions of an
    event; the result has them and stays in that order, so joins by them need no other shuffle.
    """
    counted = columns is None
    key = list(dict.fromkeys([*EVENT_KEY, *(together or [])]))
    cols = ITEM_ALL if counted else list(dict.fromkeys([*key, "updated", "fetched_at", *columns]))
    if counted:
        rows = _distinct_by_key(items, EVENT_KEY, cols)
    else:
        rows = items.select(*cols).repartition(*(together or EVENT_KEY))  # one exchange for the aggregate and the window
    winner = [c for c in cols if c not in key]
    aggs = [F.max(_winner_struct(["updated", "fetched_at"], winner)).alias("best")]
    if counted:
        aggs.append(F.count(F.lit(1)).alias("n"))
    per_instant = rows.groupBy(*key, "fetched_at").agg(*aggs)
    w = Window.partitionBy(*key).orderBy("fetched_at")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = [
        *key,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        F.max("best").over(upto).alias("w"),
    ]
    if counted:
        out.append(F.sum("n").over(upto).cast("int").alias("version_count"))
    spans = per_instant.select(*out)
    keep = EVENT_COLUMNS if counted else [c for c in cols]
    return spans.select(
        *[c if c in key else F.col(f"w.{c}").alias(c) for c in keep],
        *(["version_count"] if counted else []),
        "valid_from",
        "valid_to",
    )


def newest_task() -> F.Column:
    """Aggregate: the version of a task with the greatest ``changed_at``, as a struct."""
    return F.max(_winner_struct(["changed_at"], TASK_ALL))


def current_tasks(changes: DataFrame, cutoff=None) -> DataFrame:
    """Open tasks: per (user, task) the version with the greatest ``changed_at``;
    a winner that is checked or deleted removes the task."""
    if cutoff is not None:
        changes = changes.filter(F.col("changed_at") <= F.lit(cutoff).cast("timestamp"))
    rows = _distinct_by_key(changes, TASK_KEY, TASK_ALL)
    agg = rows.groupBy(*TASK_KEY).agg(newest_task().alias("w"))
    return agg.filter(~F.col("w.checked") & ~F.col("w.is_deleted")).select(
        *[F.col(f"w.{c}").alias(c) for c in TASK_COLUMNS]
    )


def task_states(changes: DataFrame) -> DataFrame:
    """The ``newest`` version of each task in a batch."""
    return changes.groupBy(*TASK_KEY).agg(newest_task().alias("newest"))


def merged_tasks(states: DataFrame) -> DataFrame:
    """Open tasks, as :func:`current_tasks` gives them, from the states of any batches."""
    merged = states.groupBy(*TASK_KEY).agg(F.max("newest").alias("w"))
    return merged.filter(~F.col("w.checked") & ~F.col("w.is_deleted")).select(*[f"w.{c}" for c in TASK_COLUMNS])


def task_intervals(changes: DataFrame) -> DataFrame:
    """Per task, each winner with the ``changed_at`` interval it is current in.

    A version is visible from its own ``changed_at``; checked or deleted
    winners are kept (flag ``is_open``) so later filters can drop them.  The tasks of
    a user are brought together, ready to be joined to the user's runs.
    """
    rows = _distinct_by_key(changes, ["user_id"], TASK_ALL)
    per_instant = rows.groupBy(*TASK_KEY, "changed_at").agg(
        newest_task().alias("best")
    )
    w = Window.partitionBy(*TASK_KEY).orderBy("changed_at")
    spans = per_instant.select(
        *TASK_KEY,
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
        F.col("best").alias("w"),
    )
    return spans.select(
        *[c if c in TASK_KEY else F.col(f"w.{c}").alias(c) for c in TASK_COLUMNS],
        (~F.col("w.checked") & ~F.col("w.is_deleted")).alias("is_open"),
        "valid_from",
        "valid_to",
    )


def in_interval(ts, frm: str = "valid_from", to: str = "valid_to") -> F.Column:
    """``valid_from <= ts < valid_to`` with an open end for a null ``valid_to``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.col(frm) <= ts) & (F.col(to).isNull() | (ts < F.col(to)))
