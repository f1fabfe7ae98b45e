"""Move old events out of the fact into an archive, with a summary that keeps all totals answerable.

A run writes the archived events, the retained fact and the summary into one new folder, which
counts from the moment its mark is written.  Stopped before that, it has changed nothing and the
next run starts afresh, so no event is lost or kept twice.  Folders of earlier runs and the
read-only history stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.model import FACT_COLUMNS, LINE, TIME
from floorwatch.operators.archiving import SUMMARY_TOTALS, archive_summary, retained_from
from floorwatch.session import pin
from floorwatch.sources.warehouse import Warehouse


def archive_events(wh: Warehouse, cutoff: dt.datetime) -> DataFrame:
    """Archive each line's events that its totals since ``cutoff`` don't need; return the summary.

    Uptime, downtime and cycles of the retained fact plus those of the summary equal the totals
    before.  A later run with a later cutoff adds to the archive and the summary; one with nothing
    to move changes nothing.  Events without a line id stay in the fact.  The key rule still knows
    archived events, but a late row from before ``retained_from`` that was never loaded counts as
    one more interval of its line, as the archived ones around it are no longer split.
    """
    loads, fact = wh.fact_load_ids(), wh.fact()
    kept = pin(retained_from(fact, cutoff), "retained-from")
    summary = pin(archive_summary(fact, wh.statuses(), kept, cutoff), "summary")
    earlier = wh.archive_summary()
    if earlier is not None:
        if summary.where("archived_events > 0").isEmpty():
            return earlier
        before = earlier.select(LINE, *[F.col(c).alias(f"_{c}") for c in SUMMARY_TOTALS])
        summary = summary.join(before, LINE, "left").withColumns(
            {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in SUMMARY_TOTALS}).select(*summary.columns)
    dated = fact.join(kept, LINE, "left")
    gone = F.coalesce(F.col(TIME) < F.col("retained_from"), F.lit(False))
    wh.write_archive(dated.where(gone).select(*FACT_COLUMNS), dated.where(~gone).select(*FACT_COLUMNS), summary, loads)
    wh.register_views()
    return wh.archive_summary()
