"""dayloom: per-user daily agendas and journals computed as Spark jobs.

The library turns landed calendar, task, forecast and time-tracking exports
into one digest row per (user, run instant), for any number of users and
days at once.  Every job is a lazy DataFrame plan; nothing is collected to
the driver.
"""

__all__ = ["jobs"]
