"""Enrichment through an external lookup service, called concurrently from each task.

When the dimension lives in a service that only answers point lookups (no
table to join), every distinct key is looked up once and the answers are joined
back. Each task streams its keys through a small pool of concurrent calls: at
most ``max_in_flight`` calls are outstanding per task. A call that has not
answered ``timeout_s`` after it started is given up and its rows emit nothing,
but it holds its place until it returns, so that a slow service is never sent
more calls than it was promised. Clients should therefore end their calls themselves. If calls that don't return
hold all places for ``stalled_s``, the task fails, so that Spark runs it again elsewhere or reports it.
Total concurrency against the service is ``max_in_flight`` times the number
of running tasks, so size the partitions with the service's limit in mind.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, wait
from threading import Thread

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _start(call: Callable, key: object) -> Future:
    """The call in a thread that doesn't keep the worker alive."""
    answer: Future = Future()

    def run() -> None:
        try:
            answer.set_result(call(key))
        except BaseException as failure:
            answer.set_exception(failure)

    Thread(target=run, daemon=True).start()
    return answer


def _lookups(keys: list, call: Callable, given_up: set[Future], max_in_flight: int, timeout_s: float,
             stalled_s: float) -> Iterator[tuple[object, object]]:
    """Yield ``(key, answer)`` as calls finish; timed-out or failed calls yield nothing."""
    pending: dict[Future, tuple[object, float]] = {}
    waiting = deque(keys)
    while waiting or pending:
        given_up.difference_update([f for f in given_up if f.done()])
        while waiting and len(pending) + len(given_up) < max_in_flight:
            key = waiting.popleft()
            pending[_start(call, key)] = key, time.monotonic() + timeout_s
        left = max(0.0, min(end for _, end in pending.values()) - time.monotonic()) if pending else stalled_s
        returned, _ = wait([*pending, *given_up], timeout=left, return_when=FIRST_COMPLETED)
        if not pending and not returned:
            raise TimeoutError(f"{len(given_up)} lookups have not returned {stalled_s} s after they were given up")
        now = time.monotonic()
        for fut, (key, end) in list(pending.items()):
            if fut.done():
                del pending[fut]
                if fut.exception() is None:
                    yield key, fut.result()
            elif end <= now:
                del pending[fut]
                given_up.add(fut)


def async_lookup(df: DataFrame, key_col: str, make_client: Callable[[], Callable[[object], object]],
                 out_col: str, out_type: T.DataType, max_in_flight: int = 10, timeout_s: float = 40.0,
                 stalled_s: float = 600.0) -> DataFrame:
    """Add ``out_col`` from ``client(key)`` for each row, calls running concurrently per task.

    ``make_client`` runs once per task and returns the call, so connections
    are opened on the executors, never shipped from the driver. Rows whose
    call times out or raises are dropped; answers of ``None`` are kept as
    null.
    """
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = make_client()
        given_up: set[Future] = set()
        for batch in batches:
            found = list(_lookups(batch.column(0).to_pylist(), call, given_up, max_in_flight, timeout_s, stalled_s))
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], field.type) for i, field in enumerate(batch.schema)],
                                             schema=batch.schema)

    # The number is given so that few keys still spread over several tasks, each with its own calls.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(F.col(key_col).alias("_key")).distinct().repartition(tasks, "_key")
    unanswered = keys.withColumn(out_col, F.lit(None).cast(out_type))
    answers = unanswered.mapInArrow(per_partition, unanswered.schema)
    return df.join(answers, F.col(key_col).eqNullSafe(F.col("_key"))).drop("_key")
