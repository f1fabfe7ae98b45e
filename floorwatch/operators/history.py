"""What the floor's totals were after each delivery, from one pass over the events.

Recomputing every total once per delivery would read the fact as often as there are deliveries.
Instead each event is seen as put into its line's sequence by the delivery that brought it: it ends
the interval before it and opens a new one, which changes the totals by a known amount.  Events of
one delivery that stand side by side are put in together, as one stretch.

The two neighbours of a stretch are the nearest events on either side that came no later.  A stack
finds them in one reading by time: a stretch waits on it until an earlier delivery's event follows.
Lines are read by day first, so that a busy line is spread over many tasks.  Only stretches whose
neighbours lie in other days are left for a second reading, a few per day and delivery.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.time import SECONDS_PER_DAY, epoch_seconds
from floorwatch.model import LINE, RUNNING_STATUS_NAMES, START, STOP, STOPPED_STATUS_NAMES, TIME
from floorwatch.session import pin

#: Day number given to events that no delivery brought: before any delivery.
STORED = -1_000_000

# States of an event in the sequence of all events, and in that of START and STOP alone.
_OTHER, _RUNNING, _STOPPED, _OPENS, _CLOSES = range(5)

_SUMS = ["uptime", "downtime", "cycle", "cycles"]
_STRETCH = ["first_time", "first_state", "last_time", "last_state"]
_SCHEMA = (f"{LINE} string, in_cycles boolean, part long, arrived int, first_time long, first_state int, "
           "last_time long, last_state int, uptime long, downtime long, cycle long, cycles long")
_COLUMNS = [LINE, "in_cycles", "part", "arrived", *_STRETCH, *_SUMS]


def _count(sums: list[int], before: tuple, after: tuple, sign: int = 1) -> None:
    """Add the interval from the end of one stretch to the start of the next."""
    seconds = sign * (after[1] - before[3])
    if before[4] == _RUNNING:
        sums[0] += seconds
    elif before[4] == _STOPPED:
        sums[1] += seconds
    elif after[2] == _CLOSES:
        sums[2] += seconds
        sums[3] += sign


def _insert(sums: list[int], before: tuple | None, stretch: tuple, after: tuple | None) -> None:
    if before:
        _count(sums, before, stretch)
    if after:
        _count(sums, stretch, after)
    if before and after:
        _count(sums, before, after, -1)


def _settle(rows: Iterable[tuple], last_reading: bool) -> Iterator[tuple]:
    """Changes of the totals by one sequence, and the stretches that still lack a neighbour.

    ``rows`` are (arrived, first_time, first_state, last_time, last_state, *sums) by time; rows
    without times are changes found before.
    """
    changes: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    waiting: list[tuple] = []
    for row in rows:
        arrived, first = row[0], row[1]
        if first is None:
            changes[arrived] = [a + b for a, b in zip(changes[arrived], row[5:])]
            continue
        stretch = row[:5]
        while waiting and waiting[-1][0] > arrived:
            done = waiting.pop()
            if waiting or last_reading:
                _insert(changes[done[0]], waiting[-1] if waiting else None, done, stretch)
            else:
                yield (*done, 0, 0, 0, 0)
        if waiting and waiting[-1][0] == arrived:
            same = waiting.pop()
            _count(changes[arrived], same, stretch)
            stretch = (*same[:3], *stretch[3:])
        waiting.append(stretch)
    while waiting:
        done = waiting.pop()
        if last_reading:
            _insert(changes[done[0]], waiting[-1] if waiting else None, done, None)
        else:
            yield (*done, 0, 0, 0, 0)
    for arrived, sums in changes.items():
        yield (arrived, None, None, None, None, *sums)


def _read_in_order(rows: DataFrame, last_reading: bool) -> DataFrame:
    """Settle every (line, kind of sequence, part), each read as a stream in time order."""
    key = [LINE, "in_cycles", "part"]

    def settle(batches):
        from itertools import groupby

        def stream():
            for batch in batches:
                columns = [batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in _COLUMNS]
                yield from zip(*columns)

        out = []
        for sequence, members in groupby(stream(), lambda row: row[:3]):
            for found in _settle((m[3:] for m in members), last_reading):
                out.append((*sequence, *found))
                if len(out) == 50_000:
                    yield _frame(out)
                    out = []
        yield _frame(out)

    return rows.select(_COLUMNS).repartition(*key).sortWithinPartitions(*key, "first_time").mapInPandas(settle, _SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_COLUMNS)
    return frame.astype({c: "Int64" for c in _COLUMNS[2:]})


def line_changes(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per line and arrival, by how much its uptime, downtime and cycle seconds changed.

    ``events`` hold a line, status, time and ``arrived``, the day number of the delivery.  Times
    are unique per line.  Events of an unknown status count in cycles only, if START or STOP.
    """
    name = F.col("status_name")
    state = F.when(name.isin(*RUNNING_STATUS_NAMES), _RUNNING).when(name.isin(*STOPPED_STATUS_NAMES), _STOPPED).otherwise(_OTHER)
    bound = F.when(F.col("status_id") == STOP, _CLOSES).when(F.col("status_id") == START, _OPENS)
    known = events.join(statuses.select("status_id", "status_name", F.lit(True).alias("known")), "status_id", "left")
    member = lambda in_cycles, state: F.struct(F.lit(in_cycles).alias("in_cycles"), state.cast("int").alias("state"))
    placed = known.select(LINE, "arrived", epoch_seconds(TIME).alias("at"), F.explode(F.array(
        member(False, F.when(F.col("known"), state)), member(True, bound))).alias("as")).where("as.state is not null")
    single = placed.select(
        LINE, "as.in_cycles", F.floor(F.col("at") / SECONDS_PER_DAY).cast("long").alias("part"), "arrived",
        F.col("at").alias("first_time"), F.col("as.state").alias("first_state"), F.col("at").alias("last_time"),
        F.col("as.state").alias("last_state"), *[F.lit(0).cast("long").alias(c) for c in _SUMS])
    by_day = _read_in_order(single, last_reading=False)
    settled = _read_in_order(by_day.withColumn("part", F.lit(0).cast("long")), last_reading=True)
    is_state = lambda wanted: F.sum((F.col("as.state") == wanted).cast("long"))
    sizes = placed.where("not as.in_cycles").groupBy(LINE, "arrived").agg(
        F.count("*").alias("events"), is_state(_RUNNING).alias("running"), is_state(_STOPPED).alias("stopped"))
    both = settled.select(LINE, "arrived", *_SUMS).unionByName(sizes, allowMissingColumns=True)
    return both.groupBy(LINE, "arrived").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*_SUMS, "events", "running", "stopped")])


def changes_by(new: DataFrame, old: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per line, by how much ``new`` events change the totals of a fact that held the ``old`` ones.

    Only old events on the days of a line's new ones are read one by one.  Of its other days the
    first and last event are enough, as nothing else there can stand next to a new event.
    """
    known = lambda df: df.join(statuses.select("status_id"), "status_id", "left_semi").select(
        LINE, "status_id", TIME, F.to_date(TIME).alias("day"))
    old, new = known(old), known(new)
    days = pin(new.select(LINE, "day").distinct(), "days")
    event = F.struct(TIME, "status_id")
    quiet = old.join(days, [LINE, "day"], "left_anti")
    edges = quiet.groupBy(LINE, "day").agg(F.array_distinct(F.array(F.min(event), F.max(event))).alias("edges"))
    edges = edges.join(days.select(LINE).distinct(), LINE, "left_semi")
    beside = old.join(days, [LINE, "day"], "left_semi").drop("day").unionByName(edges.select(LINE, F.inline("edges")))
    events = beside.withColumn("arrived", F.lit(STORED)).unionByName(new.drop("day").withColumn("arrived", F.lit(0)))
    return line_changes(pin(events, "events"), statuses).where("arrived = 0").drop("arrived")


def _blocks(start: Column, end: Column, levels: int) -> Column:
    """[start, end) as few aligned blocks of 1, 2, 4, ... days, at most two of each length."""
    found = []
    for level in range(levels):
        first, last = F.ceil(start / (1 << level)), F.floor(end / (1 << level))
        block = lambda at: F.struct(F.lit(level).alias("level"), at.cast("long").alias("at"))
        found += [F.when((first < last) & (first % 2 == 1), block(first)), F.when((first < last) & (last % 2 == 1), block(last - 1))]
    return F.filter(F.array(*found), lambda b: b.isNotNull())


def report_history(stored: DataFrame, appended: DataFrame, statuses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per delivery: what it appended, and the floor's totals and worst line after it.

    ``appended`` are the fact rows that the deliveries added to ``stored``, with their
    ``delivery_date``; ``deliveries`` lists every date, also of deliveries that added nothing.
    Totals are null where no line has a figure, the worst line while there are no events.
    """
    days = deliveries.select("delivery_date").distinct()
    first, last = days.agg(F.min(F.unix_date("delivery_date")), F.max(F.unix_date("delivery_date"))).first()
    first, last = first or 0, last or 0
    levels = (last - first + 1).bit_length() + 1

    events = stored.select(LINE, "status_id", TIME, F.lit(STORED).alias("arrived")).unionByName(
        appended.select(LINE, "status_id", TIME, F.unix_date("delivery_date").alias("arrived")))
    by_line = Window.partitionBy(LINE).orderBy("arrived")
    so_far = lambda c: F.sum(c).over(by_line.rowsBetween(Window.unboundedPreceding, 0))
    # A line's only event has no interval yet, so its own side has no figure.
    steps = line_changes(events, statuses).select(
        "*", so_far("events").alias("n"), so_far("downtime").alias("total_down"),
        ((so_far("events") > 0) & ((so_far("events") > 1) | (so_far("running") == 0))).cast("int").alias("has_up"),
        ((so_far("events") > 0) & ((so_far("events") > 1) | (so_far("stopped") == 0))).cast("int").alias("has_down"),
        F.lead("arrived").over(by_line).alias("until"))
    newly = lambda c: (F.col(c) - F.coalesce(F.lag(c).over(by_line), F.lit(0))).alias(f"new_{c}")
    steps = steps.select("*", newly("has_up"), newly("has_down"))

    # One row per delivery from here on: a window over all of them is small.
    counted = [*_SUMS, "new_has_up", "new_has_down"]
    per_delivery = steps.groupBy("arrived").agg(*[F.sum(c).alias(c) for c in counted])
    dates = days.select("delivery_date", F.unix_date("delivery_date").alias("arrived"))
    running = Window.orderBy("arrived").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_delivery.join(dates, "arrived", "full").select(
        "arrived", "delivery_date", *[F.sum(c).over(running).alias(c) for c in counted]).where("delivery_date is not null")

    worst = F.min(F.struct((F.col("has_down") == 0).alias("none"), (-F.col("total_down")).alias("less"), F.col(LINE).alias("line")))
    start = F.greatest(F.col("arrived"), F.lit(first)) - first
    end = F.coalesce("until", F.lit(last + 1)) - first
    of_block = steps.where("n > 0").select(LINE, "has_down", "total_down", F.explode(_blocks(start, end, levels)).alias("block")) \
        .groupBy("block").agg(worst.alias("worst"))
    holding = F.array(*[F.struct(F.lit(k).alias("level"), F.floor((F.col("arrived") - first) / (1 << k)).cast("long").alias("at"))
                        for k in range(levels)])
    tops = dates.select("delivery_date", F.explode(holding).alias("block")).join(of_block, "block") \
        .groupBy("delivery_date").agg(F.min("worst").alias("worst"))

    added = appended.groupBy("delivery_date").agg(F.count("*").alias("appended_rows"))
    shown = lambda c, condition, name: F.when(F.expr(condition), F.col(c)).cast("long").alias(name)
    return totals.join(added, "delivery_date", "left").join(tops, "delivery_date", "left").select(
        "delivery_date", F.coalesce("appended_rows", F.lit(0).cast("long")).alias("appended_rows"),
        shown("uptime", "new_has_up > 0", "uptime_seconds"), shown("downtime", "new_has_down > 0", "downtime_seconds"),
        shown("cycle", "cycles > 0", "cycle_seconds"), F.col("worst.line").alias("top_line"),
        F.when(~F.col("worst.none"), -F.col("worst.less")).cast("long").alias("top_downtime_seconds"))
