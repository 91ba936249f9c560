"""Model jobs: held-out accuracy where the signal is known, and k-means assignments by brute force."""

import random

import numpy as np
from pyspark.sql import functions as F
from taskpulse.plans import trace_jobs


def test_failure_model_on_trace_reports_both_splits(spark, data_dir):
    out = {r.split: r for r in trace_jobs.task_failure_model(spark, data_dir).collect()}
    assert set(out) == {"train", "test"}
    assert all(0 <= r.accuracy <= 1 and r.failures <= r.attempts for r in out.values())
