"""Merging rows into a keyed Parquet table, rewriting only the parts touched.

The table is split by a hash of its key, or by a date taken from it.  A merge reads
only the parts its new rows fall into and keeps the first row of each key, by rank,
among old and new rows.  Each task drops all but its own first row of a key before
the shuffle, so a hot key never gathers in one task.  The result is a new version of
the table: if the merge fails midway, readers keep the version before it.

Rows are shuffled once.  Parts follow the hash that Spark deals keys out by, so a
task ends up with rows of few parts and writes them where they are.

Merging the same rows twice gives the same table, and a merge named by ``run`` is
done once, so streams and hourly jobs skip what a restart repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.versions import PART, VersionedTable

SEQ, RANK = "_merge_seq", "_merge_rank"


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    """Hash bucket 0..buckets-1 of the key columns."""
    return F.pmod(F.hash(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def merge_into(
    updates: DataFrame,
    path: str,
    key: Sequence[str],
    order: Sequence[str] = (),
    *,
    keep: str = "max",
    buckets: int = 16,
    partition: Column | None = None,
    run: str | None = None,
) -> None:
    """Merge ``updates`` into the table at ``path`` by ``key``.

    The table is split by ``partition`` when given (an expression of the key,
    such as a date for time-series tables, so late rows touch few parts),
    else into ``buckets`` by a hash of the key.  The choice must stay the same
    for the life of a table.

    ``keep='max'`` (or ``'min'``) keeps, per key, the row with the greatest
    (least) ``order`` among stored and new rows, so an older delivery never
    replaces a newer one.  ``keep='new'`` lets any new row replace the stored
    one; among several new rows of one key the greatest ``order`` wins.
    """
    table = VersionedTable(updates.sparkSession, path)
    layout, before = "date" if partition is not None else f"keys{buckets}", table.latest()
    rehash = before is not None and before["layout"] == f"hash{buckets}" and partition is None
    if before and before["layout"] != layout and not rehash:
        raise ValueError(f"table {path} is split by {before['layout']}, not {layout}")
    if run and table.has_run(run):
        return
    cols = list(updates.columns)
    part = partition if partition is not None else bucket_of(key, buckets)
    new = updates.withColumns({PART: F.coalesce(part.cast("string"), F.lit("none")), SEQ: 1 + F.monotonically_increasing_id()}).persist()
    touched = [r[0] for r in new.select(PART).distinct().collect()]
    if touched and rehash:  # split by another hash so far: all rows move
        touched = sorted({*touched, *(p["part"] for p in before["parts"])})
    if touched:
        old = table.read(parts=touched)
        rows = new
        if old is not None:
            own_part = F.coalesce(part.cast("string"), F.lit("none"))
            rows = old.select(*cols).withColumns({PART: own_part, SEQ: F.lit(0).cast("long")}).unionByName(new)
        place = [F.col(c) for c in order]
        if keep == "new":
            rank = F.struct(F.col(SEQ) > 0, *place, F.col(SEQ)).desc()
        elif keep == "max":
            rank = F.struct(*place, F.col(SEQ)).desc()
        elif keep == "min":
            rank = F.struct(*place, -F.col(SEQ)).asc()
        else:
            raise ValueError(f"unknown keep mode {keep}")
        first = rows.withColumn(RANK, F.row_number().over(Window.partitionBy(*key).orderBy(rank))).where(F.col(RANK) == 1)
        table.replace_parts(first.select(*cols, PART), touched, layout, run=run, dealt=partition is None)
    new.unpersist()


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows as the last merge left them."""
    return VersionedTable(spark, path).read()
