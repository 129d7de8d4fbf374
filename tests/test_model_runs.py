"""The rows of whole model runs, through the table store and through the topic."""

import collections

import pytest

from regioncast.operators.forecast import model_records
from regioncast.plans import landed, landed_jobs, landed_stream
from tests.conftest import data_root


def _documents(rows):
    """The documents of each run by region and metric, none of them twice."""
    runs = collections.defaultdict(dict)
    for r in rows:
        key = r.region_id, r.name
        assert key not in runs[r.run_id]
        runs[r.run_id][key] = [r.day, r.intercept, *r.coefficients, *r.predictions]
    return runs


def _expected(stats):
    return {(r.region_id, r.name): [r.day, r.intercept, *r.coefficients, *r.predictions] for r in model_records(stats).collect()}


def _same(found, expected):
    assert expected and found.keys() == expected.keys()
    for key, numbers in expected.items():
        assert found[key] == pytest.approx(numbers, rel=1e-9, abs=1e-9)


def test_runs_under_given_ids_hold_their_own_documents(spark):
    data_dir = f"{data_root()}/sf0.001"
    runs = _documents(landed_jobs.model_runs_with_fixed_id(spark, data_dir).collect())
    assert sorted(runs) == [1, 2, 3]
    _same(runs[1], _expected(landed.history_stats(spark, data_dir)))
    after = _expected(landed.daily_increment(spark, data_dir))
    _same(runs[2], after)
    _same(runs[3], after)


def test_a_published_day_starts_one_run_over_all_stored_rows(spark):
    data_dir = f"{data_root()}/sf0.001"
    runs = _documents(landed_stream.daily_run_through_topic(spark, data_dir).collect())
    assert len(runs) == 1
    _same(*runs.values(), _expected(landed.daily_increment(spark, data_dir)))
