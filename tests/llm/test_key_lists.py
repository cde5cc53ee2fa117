"""Keys packed into lists, and intermediate tables that leave no shuffled rows behind."""

from __future__ import annotations

import re
import time

import numpy as np

from tickscope.llm.key_lists import deal, keys_of, lists, original, pack, unpack
from tickscope.llm.scratch import Scratch


def test_lists_give_back_their_keys_in_fewer_bytes():
    keys = np.concatenate([np.random.default_rng(1).integers(-2**63, 2**63 - 1, 1 << 20), [0, -1, 5, 5]])
    order, spread = deal(keys)
    size, seen = 0, set()
    for part, place, packed in lists(spread):
        assert (original(part, keys_of(packed)) == keys[order[place]]).all() and part not in seen
        size += len(packed)
        seen.add(part)
    assert size < 7 * len(keys)
    for numbers in ([0], [1, 255, 256], [2**64 - 1, 0]):
        assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


def test_shuffled_rows_leave_the_disk_once_a_table_is_written(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", blocks.getAllFiles().mkString(" ")))

    before, scratch = shuffled(), Scratch(spark, free_shuffles=True)
    stored = scratch.store(spark.range(1000).repartition(3, "id"), "freed")
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert stored.count() == 1000
    scratch.clear()
