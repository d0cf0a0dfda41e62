"""Tests for boosting over large blocks and the overhead of its many short tasks."""

import gc

import numpy as np
import pytest
from highwater.runtime import tune_worker_for_short_tasks


def test_tuned_worker_gc_scans_few_objects_and_still_collects_new_garbage():
    try:
        tune_worker_for_short_tasks()
        assert len(gc.get_objects()) < 1_000
        cycle = []
        cycle.append(cycle)
        del cycle
        tune_worker_for_short_tasks()
        assert gc.collect() >= 1
    finally:
        gc.unfreeze()
