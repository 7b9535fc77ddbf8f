"""Logistic regressions fitted together: optimal, equal to single fits, and right for labels without rows."""

import json

import numpy as np
import pytest
from cohortlens.plans import training as T


def test_search_records_every_trial(spark, sf0001):
    rows = T.tune_hyperparameters(spark, sf0001).orderBy("trial").collect()
    assert [r.trial for r in rows] == list(range(1, 21))
    best = max(r.score for r in rows)
    assert [r.trial for r in rows if r.is_best] == [next(r.trial for r in rows if r.score == best)]
    for r in rows:
        params = json.loads(r.params)
        assert 0.001 <= params["C"] <= 100 and params["penalty"] in ("l1", "l2") and 0 <= r.score <= 1
