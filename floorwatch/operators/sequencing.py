"""The next event of the same line, without one task per line.

``lead`` over ``Window.partitionBy(line).orderBy(time)`` puts every event of a line
into one task.  A line that holds a third of all rows would then be sorted and
buffered by a single executor.  Here the window is keyed by (line, time bucket)
instead, so a hot line spreads over as many tasks as it has buckets.

The last event of a bucket still needs the first event of the line's next
non-empty bucket, however many silent buckets lie between them.  That link comes
from a small aggregate: the first event of every (line, bucket), ordered per line
by bucket with one more ``lead``.  Each link is added to its bucket as a sentinel
row that sorts after every real row of the bucket; the bucket-local search then
reaches it, and the sentinels are dropped.  The result equals a per-line ``lead``
for any bucket width, because the time order within a line is unique.

The same pass can find several successors of each row, such as the next event of any
kind and the next START or STOP.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.time import epoch_seconds
from floorwatch.session import spread

# Width of the time buckets that split a line's window.  An hour keeps each window
# group small for any data size, because event times are unique per line.
DEFAULT_BUCKET_SECONDS = 3600

_BUCKET = "_fw_bucket"
_TIME = "_fw_time"
_ROW = "_fw_row"
_SENTINEL = "_fw_sentinel"


def with_next_event(
    df: DataFrame,
    key: str,
    order: str,
    carry: Sequence[str] = (),
    prefix: str = "next_",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the ``order`` value and ``carry`` columns of each row's successor within ``key``.

    ``order`` must be a zone-less time, unique within each ``key``.  The new columns
    are ``prefix + order`` and ``prefix + c`` for each carried column; all are null
    for the last row of a key.
    """
    return with_next_events(df, key, order, {prefix: F.lit(True)}, carry, bucket_seconds)


def with_next_events(
    df: DataFrame,
    key: str,
    order: str,
    successors: Mapping[str, Column],
    carry: Sequence[str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Like :func:`with_next_event` for several kinds of successor, in one pass.

    ``successors`` maps each prefix to the condition that such a successor meets; a row's
    own values never count.
    """
    fields = [order, *carry]
    others = [c for c in df.columns if c != key]
    names = {prefix: f"_fw_{i}" for i, prefix in enumerate(successors)}
    event = F.struct(*[F.col(c) for c in fields])
    bucket = F.floor(epoch_seconds(F.col(order)) / F.lit(bucket_seconds))
    tagged = df.select(
        F.col(key),
        bucket.alias(_BUCKET),
        F.col(order).alias(_TIME),
        *[F.when(successors[prefix], event).alias(name) for prefix, name in names.items()],
        F.struct(*[F.col(c) for c in others]).alias(_ROW),
        F.lit(False).alias(_SENTINEL),
    )

    # First such event of every (line, bucket): min and min_by keep fixed-width buffers,
    # so this is a hash aggregate with a map-side partial step.
    firsts = df.groupBy(F.col(key), bucket.alias(_BUCKET)).agg(*[
        agg.alias(f"{name}_{i}")
        for prefix, name in names.items()
        for at in [F.when(successors[prefix], F.col(order))]
        for i, agg in enumerate([F.min(at), *[F.min_by(c, at) for c in carry]])
    ])
    found = {name: F.when(F.col(f"{name}_0").isNotNull(), F.struct(*[F.col(f"{name}_{i}").alias(c) for i, c in enumerate(fields)]))
             for name in names.values()}
    later_buckets = Window.partitionBy(key).orderBy(F.col(_BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    links = firsts.select(key, _BUCKET, *[F.last(f, ignorenulls=True).over(later_buckets).alias(n) for n, f in found.items()])
    sentinels = links.where(F.coalesce(*names.values()).isNotNull()).select(
        key,
        _BUCKET,
        F.lit(None).cast("timestamp_ntz").alias(_TIME),
        *names.values(),
        F.lit(None).cast(tagged.schema[_ROW].dataType).alias(_ROW),
        F.lit(True).alias(_SENTINEL),
    )

    # Latest first, the sentinel before all: the last one seen is the nearest later event.
    later = Window.partitionBy(key, _BUCKET).orderBy(F.col(_TIME).desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    nexts = spread(tagged.unionByName(sentinels), key, _BUCKET).select(
        key, _ROW, _SENTINEL, *[F.last(n, ignorenulls=True).over(later).alias(n) for n in names.values()]
    ).where(~F.col(_SENTINEL))
    return nexts.select(
        *[(F.col(key) if c == key else F.col(f"{_ROW}.{c}").alias(c)) for c in df.columns],
        *[F.col(f"{name}.{c}").alias(prefix + c) for prefix, name in names.items() for c in fields],
    )
