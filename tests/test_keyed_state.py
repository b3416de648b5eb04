"""Live counters after every batch, against counting all events so far."""

import os
import random
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventlens.streaming import jobs
from eventlens.streaming.keyed_state import STRETCH, LiveCounter

DAY = 86_400


def _line(account, second):
    time = f"2026-03-{11 + second // DAY:02d} {second % DAY // 3600:02d}:{second % 3600 // 60:02d}:{second % 60:02d}"
    return f"1\ts01\t10.0.0.1\t4\t1\tch0\tios\t{account}\t\t1\t0\tmap_0\t{time}"


def _live(events):
    """Counters by hand: the newest run of each account, if it ends at most 20 s before the newest event."""
    live, now = {}, max(s for _, s in events)
    for account in {a for a, _ in events}:
        times = sorted((s for a, s in events if a == account), reverse=True)
        n = 1
        while n < len(times) and times[n - 1] - times[n] <= 20:
            n += 1
        if now - times[0] <= 20:
            live[account] = (n, times[0] + 20)
    return live


def test_live_counters_after_every_batch(spark, scratch):
    # made-up events: runs over the border of two stretches of state, which lies at DAY, events that come days late and join two runs, ties, and idle accounts
    rng = random.Random(1)
    batches = [
        [("a", 0), ("a", 15), ("b", 5), ("b", 5)],
        [("a", 50), ("c", 60)],
        [("a", 33), ("b", 61)],
        [("a", DAY - 10), ("b", DAY - 15), ("b", DAY + 5), ("c", DAY - 15)],
        [("a", DAY + 7), ("b", DAY - 30), ("c", 61), ("late", 3)],
        [("b", DAY + 30), ("z", 2 * DAY)],
        [("b", 2 * DAY + 5), ("a", 2 * DAY - 12), ("a", 2 * DAY + 1), ("z", 2 * DAY - 20), ("z", 2 * DAY - 41)],
        [(rng.choice("abcz"), 2 * DAY + rng.randrange(-60, 40)) for _ in range(60)],
    ]
    inbox, store, ck = (os.path.join(scratch, x) for x in ("in", "store", "ck"))
    os.makedirs(inbox)
    events = []
    for i, batch in enumerate(batches):
        part = os.path.join(scratch, f"part{i}")
        spark.createDataFrame([(_line(*e),) for e in batch], "line string").coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i:02d}.parquet"))
        events += batch
        jobs.account_live_counters_stream(spark, inbox, store, ck)
        start = F.lit("2026-03-11").cast("timestamp")
        found = jobs.read_live_counters(spark, store).withColumn("s", F.unix_seconds("expires_at") - F.unix_seconds(start))
        assert {r.account: (r.n, r.s) for r in found.collect()} == _live(events), i


class State:
    """One key's state in memory, which lists the calls made to it."""

    def __init__(self):
        self.calls, self.value, self.map = [], None, {}

    def getValueState(self, *_):
        return SimpleNamespace(get=lambda: self.value, update=lambda value: setattr(self, "value", value))

    def getMapState(self, *_):
        return SimpleNamespace(getValue=self.get_value, updateValue=self.map.__setitem__)

    def get_value(self, key):
        self.calls.append(("spans", *key))
        return self.map.get(key)

    def registerTimer(self, at):
        self.calls.append(("timer", at))

    def deleteTimer(self, at):
        self.calls.remove(("timer", at))


def test_a_counter_reads_only_state_that_may_exist():
    second = 1_000_000
    state, counter = State(), LiveCounter(20 * second)
    counter.init(state)
    watermark = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)

    def count(*times):
        return [tuple(row) for row in counter.handleInputRows(("a",), iter([Row(key="a", start=t, end=t, events=1) for t in times]), watermark)]

    # a new key with events in two stretches, the last 40 s after the border
    assert count(5 * second, STRETCH + 40 * second) == [("a", 1, STRETCH + 60 * second)]
    assert state.calls == [("timer", STRETCH // 1000 + 60_001)]
    assert count(STRETCH + 50 * second) == [("a", 2, STRETCH + 70 * second)]
    assert ("spans", 1) in state.calls and ("spans", 0) not in state.calls
    assert len(np.frombuffer(state.map[(1,)][0], dtype=np.int64)) == 3
    # the timer tells when the counter expired
    state.value = None
    timer = SimpleNamespace(getExpiryTimeInMs=lambda: STRETCH // 1000 + 70_001)
    assert [tuple(row) for row in counter.handleExpiredTimer(("a",), watermark, timer)] == [("a", None, STRETCH + 70 * second)]
