"""Keyed state for stream operators Spark has no built-in for.

The processor runs under ``transformWithStateInPandas`` (RocksDB state
store), one call per key and micro-batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Processors run inside Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# pandas treats NaN as missing, so NaN doubles would come back from a Python
# processor as nulls. Callers send an "isnan__<column>" flag beside each double
# column and restore NaN from it afterwards (see tickscope.streaming.features).
NAN_FLAG = "isnan__"


class FirstArrival(StatefulProcessor):
    """Keep the first-arriving row of each (symbol, last_updated) pair.

    Keys are (symbol, hour of last_updated modulo the hours to remember), so one
    call handles every update time of such an hour in a batch. State
    per key is the sorted list of update times already emitted. When a newer hour
    comes to the same key, the list of the hour before it is dropped: state stays
    level in a long run, at most one time per second and symbol of the hours to
    remember. Within a batch the lowest record_id wins; a pair already emitted
    drops all later rows. Rows without a last_updated are keyed apart and always
    pass, repeats included.
    """

    def __init__(self, remember_hours: int):
        self.remember = remember_hours * 3600

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "times array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        frame = (frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)).drop(columns="dedupe_key", errors="ignore")
        if frame["last_updated"].isna().all():
            yield frame
            return
        # Most calls hold few rows, for which numpy takes a fraction of the time of pandas.
        times = frame["last_updated"].to_numpy(np.int64)
        order = np.lexsort((frame["record_id"].to_numpy(), times))
        first = order[np.append(True, np.diff(times[order]) != 0)]
        seen = np.array((self.seen.get() or ([],))[0], np.int64)
        fresh = first[~np.isin(times[first], seen)]
        if len(fresh):
            known = np.union1d(seen, times[fresh])
            self.seen.update((known[known > known[-1] - self.remember].tolist(),))
            yield frame.iloc[fresh]

    def close(self) -> None:
        pass
