"""Counters kept in the state store: expiring ones with timers, and running ones that start from a table.

Rows are counted up inside each task before they meet their key's state, so a
key with very many rows sends only few to it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# counters are sent whole, as the process that sets up their state may not find this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Spans of activity are stored and cut by stretches of this many microseconds, four weeks.
STRETCH = 28 * 86_400_000_000


def merged_spans(spans: np.ndarray, gap: int) -> np.ndarray:
    """Rows of ``start, end, events`` as spans more than ``gap`` apart, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1] + gap]))
    last = np.append(first[1:], len(spans)) - 1
    return np.column_stack([spans[first, 0], reach[last], np.add.reduceat(spans[:, 2], first)])


def expired(key: str, expires_ms: int) -> Row:
    return Row(key=key, n=None, expires_at=expires_ms * 1000)


class LiveCounter(StatefulProcessor):
    """Counts each key's events while no two are more than ``gap`` microseconds apart.

    The state holds every span of activity, in stretches of four weeks, so an event counts
    where its time belongs, however late it comes: it may lengthen the live
    span, join an earlier one to it, or leave it alone.
    """

    def __init__(self, gap: int) -> None:
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stretches = handle.getMapState("stretches", "stretch int", "spans binary")
        self.live = handle.getValueState("live", "newest int, events long, expires_ms long")

    def spans(self, stretch: int) -> np.ndarray:
        stored = self.stretches.getValue((stretch,))
        return np.empty((0, 3), dtype=np.int64) if stored is None else np.frombuffer(stored[0], dtype=np.int64).reshape(-1, 3)

    def newest_run(self, stretch: int, spans: np.ndarray) -> tuple[int, int]:
        """Events and end of the run that the newest event belongs to, followed back into earlier stretches."""
        start, end, events = spans[-1].tolist()
        while len(spans) == 1 and start - self.gap < stretch * STRETCH:
            stretch -= 1
            spans = self.spans(stretch)
            if not len(spans) or spans[-1, 1] < start - self.gap:
                break
            start = int(spans[-1, 0])
            events += int(spans[-1, 2])
        return events, end

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = np.array([(start, end, events) for _, start, end, events in rows])
        stretches, merged = new[:, 0] // STRETCH, {}
        newest, events, expires_ms = self.live.get() or (int(stretches.min()) - 1, 0, 0)
        for stretch in np.unique(stretches).tolist():
            spans = new[stretches == stretch]
            if stretch <= newest:  # nothing is stored beyond the newest stretch, and each look at the state costs a round trip
                spans = np.concatenate([self.spans(stretch), spans])
            merged[stretch] = merged_spans(spans, self.gap)
            self.stretches.updateValue((stretch,), (merged[stretch].tobytes(),))
        newest = max(newest, *merged)
        now_events, end = self.newest_run(newest, merged[newest] if newest in merged else self.spans(newest))
        now_expires = -(-(end + self.gap) // 1000)
        if (now_events, now_expires) == (events, expires_ms):
            return
        self.live.update((newest, now_events, now_expires))
        if expires_ms:
            self.handle.deleteTimer(expires_ms + 1)
        if now_expires >= timerValues.getCurrentWatermarkInMs():
            self.handle.registerTimer(now_expires + 1)
            yield Row(key=key[0], n=now_events, expires_at=end + self.gap)
        elif expires_ms:
            yield expired(key[0], now_expires)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield expired(key[0], expiredTimerInfo.getExpiryTimeInMs() - 1)  # timers are set 1 ms after the expiry

    def close(self) -> None:
        pass


def live_counters(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """A stream of changes ``key, n, expires_at`` to the live counters of ``events``; a null ``n`` says that one has expired.

    A counter rises with each event of its key and lives until more than
    ``gap_seconds`` pass without one, by the newest time of all events. No
    event is too late to count. Rows with a null time are left out.
    """
    gap = gap_seconds * 1_000_000
    if not 0 < gap < STRETCH:
        raise ValueError("the gap must be shorter than a stretch")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("key").dictionary_encode()
            who, at = names.indices.fill_null(-1).to_numpy(), batch.column("at").to_numpy()
            order = np.lexsort((at, who))
            who, at = who[order], at[order]
            fresh = (np.diff(who) != 0) | (np.diff(at) > gap) | (np.diff(at // STRETCH) != 0)
            first = np.flatnonzero(np.concatenate([np.ones(min(len(at), 1), dtype=bool), fresh]))
            last = np.append(first[1:], len(at)) - 1
            keys = names.dictionary.take(pa.array(who[first], mask=who[first] < 0))
            spans = [pa.array(at[first]), pa.array(at[last]), pa.array(last - first + 1)]
            yield pa.RecordBatch.from_arrays([keys, *spans], ["key", "start", "end", "events"])

    # the watermark follows the newest event; the times that are counted are plain numbers, so no row is dropped as late
    timed = events.where(F.col(ts).isNotNull()).withWatermark(ts, "0 seconds").select(F.col(key).alias("key"), F.unix_micros(ts).alias("at"))
    spans = timed.mapInArrow(counted, "key string, start long, end long, events long")
    changes = spans.groupBy("key").transformWithState(
        LiveCounter(gap), "key string, n long, expires_at long", outputMode="Update", timeMode="EventTime"
    )
    return changes.select("key", "n", F.timestamp_micros("expires_at").alias("expires_at"))


class SeededCounter(StatefulProcessor):
    """Hands out the next numbers of each key, from its start count on."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.total.update(((self.total.get() or (0,))[0] + initialState.n,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        total = (self.total.get() or (0,))[0]
        for row in rows:
            yield Row(key=key[0], first=total + 1, last=total + row.n)
            total += row.n
        self.total.update((total,))

    def close(self) -> None:
        pass


def seeded_counts(records: DataFrame, key: str, start: DataFrame) -> DataFrame:
    """A stream with one row ``key, n`` for each record: the key's count so far, this one included.

    Counts begin at those of ``start`` (``key, n``), which is read only when
    the stream first runs, and at 0 for other keys. Records of a key are
    numbered in no set order.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(0).value_counts()
            if len(counts):
                yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["key", "n"])

    parts = records.select(F.col(key).alias("key")).mapInArrow(counted, "key string, n long")
    numbers = parts.groupBy("key").transformWithState(
        SeededCounter(), "key string, first long, last long", outputMode="Append", timeMode="None",
        initialState=start.select(F.col(key).alias("key"), "n").groupBy("key"),
    )
    return numbers.select(F.col("key").alias(key), F.explode(F.sequence("first", "last")).alias("n"))
