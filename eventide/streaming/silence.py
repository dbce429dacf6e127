"""Live inactivity alerts from processing-time timers.

Each user's state holds the last record seen and its deadline, and one timer
is armed at the deadline. A new record deletes the timer and arms a new one
``timeout`` later on the processing clock; if the old deadline has already
passed (the timer has not run yet), the overdue alert is emitted first. An
expired timer emits one alert and clears the state, so each silence alerts
once and a user never seen never alerts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.config import use_rocksdb_state

# The processor travels to Python workers by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE = StructType([StructField("last_arrival_ms", LongType()), StructField("last_seq", LongType()),
                    StructField("deadline_ms", LongType())])
OUTPUT = StructType([StructField("user_id", StringType()), StructField("alert_ms", LongType()),
                     StructField("last_arrival_ms", LongType()), StructField("last_seq", LongType())])


class SilenceTimer(StatefulProcessor):
    """Arms a processing-time timer per user and alerts when it expires."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("pending", STATE)

    def _alert(self, user, at_ms: int, last_arrival: int, last_seq: int) -> pd.DataFrame:
        return pd.DataFrame({"user_id": [user], "alert_ms": [at_ms], "last_arrival_ms": [last_arrival],
                             "last_seq": [last_seq]})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        now = timerValues.getCurrentProcessingTimeInMs()
        if self.state.exists():
            last_arrival, last_seq, deadline = self.state.get()
            self.handle.deleteTimer(deadline)
            if deadline <= now:
                yield self._alert(key[0], deadline, last_arrival, last_seq)
        last = pdf.iloc[-1]
        deadline = now + self.timeout_ms
        self.handle.registerTimer(deadline)
        self.state.update((int(last["arrival_ms"]), int(last["seq"]), deadline))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.state.exists():
            last_arrival, last_seq, deadline = self.state.get()
            self.state.clear()
            yield self._alert(key[0], expiredTimerInfo.getExpiryTimeInMs(), last_arrival, last_seq)

    def close(self) -> None:
        pass


def silence_alerts(stream: DataFrame, timeout_ms: int, key: str = "user_id") -> DataFrame:
    """Alerts for keys silent for ``timeout_ms`` of processing time."""
    use_rocksdb_state(stream.sparkSession)
    rows = stream.select(key, "seq", "arrival_ms")
    return rows.groupBy(key).transformWithStateInPandas(
        statefulProcessor=SilenceTimer(timeout_ms), outputStructType=OUTPUT,
        outputMode="Append", timeMode="ProcessingTime")
