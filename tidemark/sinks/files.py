"""File sinks: plain UTF-8 text lines archived under time folders.

Rows are placed in ``dt=yyyy-MM-dd/hour=HH/minute=mm`` folders by an instant
column. Within a minute folder the rows are cut into part files: a part is
closed once it holds ``max_part_bytes`` of text, and in minutes divisible by
``roll_every_minutes`` every roll check closes the open part as well, so
those minutes hold one part per ``check_interval_s``. The batch writer
repartitions by (folder, part), so every part is written by one task as one
file; the streaming writer closes every open file at each micro-batch commit
(the checkpoint), which is what makes its output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDER_COLS = ("dt", "hour", "minute")


def minute_folders(ts: Column) -> list[Column]:
    """``dt``, ``hour`` and ``minute`` folder names of an instant, in the session time zone."""
    return [F.date_format(ts, "yyyy-MM-dd").alias("dt"), F.date_format(ts, "HH").alias("hour"),
            F.date_format(ts, "mm").alias("minute")]


def rolling_parts(df: DataFrame, ts: str, text: str, order: str, max_part_bytes: int = 1 << 30,
                  roll_every_minutes: int = 3, check_interval_s: int = 60) -> DataFrame:
    """Add the minute folder and ``part``, the number of the file a row lands in.

    A part holds the rows of one folder in ``order``. The size rule starts a
    new part each time the UTF-8 bytes written so far pass another multiple of
    ``max_part_bytes``; the clock rule, in minutes whose number divides by
    ``roll_every_minutes``, starts a new part at every roll check. Each folder
    is one minute of rows, so the running byte count is a per-minute window.
    """
    size = F.octet_length(F.col(text)) + F.lit(1)
    w = Window.partitionBy(*FOLDER_COLS).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = df.select("*", *minute_folders(F.col(ts)))
    before = F.coalesce(F.sum(size).over(w), F.lit(0))
    by_size = F.floor(before / F.lit(max_part_bytes))
    rolls = (F.minute(F.col(ts)) % roll_every_minutes) == 0
    by_clock = F.when(rolls, F.floor(F.second(F.col(ts)) / F.lit(check_interval_s))).otherwise(F.lit(0))
    checks_per_minute = max(1, -(-60 // check_interval_s))
    return staged.withColumn("part", (by_size * F.lit(checks_per_minute) + by_clock).cast("int"))


def write_text_archive(df: DataFrame, path: str, text: str, mode: str = "append") -> None:
    """Write ``text`` as UTF-8 lines under the row's folders, one file per (folder, part)."""
    (df.repartition(*FOLDER_COLS, "part")
       .select(F.col(text).alias("value"), *FOLDER_COLS)
       .write.mode(mode).partitionBy(*FOLDER_COLS).text(path))


def start_text_archive(stream: DataFrame, path: str, checkpoint: str, text: str, ts: str,
                       trigger_s: int = 60, max_records_per_file: int | None = None, available_now: bool = False):
    """Archive a stream of text rows under minute folders; files close at each batch commit.

    The file sink's commit log keeps the output exactly-once across restarts
    from ``checkpoint``. ``max_records_per_file`` caps a file's size. With
    ``available_now`` it archives what has arrived and stops.
    """
    out = stream.select(F.col(text).alias("value"), *minute_folders(F.col(ts)))
    writer = (out.writeStream.format("text").outputMode("append").partitionBy(*FOLDER_COLS)
                 .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_s} seconds")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    return writer.start(path)
