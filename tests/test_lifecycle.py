"""Test lifecycle queries on histories that span multiple timeline pages and start before 1970."""

import random
from datetime import date, timedelta

import pytest

from tests.compare import assert_matches_sql
from tests.sample_rows import FREE, PAID, TRIAL, connection_row, write_tables
from weektally import lifecycle
from weektally.lifecycle.timelines import PAGE_WEEKS


@pytest.fixture(scope="module")
def long_history(tmp_path_factory) -> str:
    rng = random.Random(3)
    n_weeks = 3 * PAGE_WEEKS
    rows = []
    for account_id in range(150):
        start_date = date(1968, 12, 1) + timedelta(days=rng.choice([0, 0, 0, 3]))
        first_week = rng.randrange(n_weeks)
        active_probability = rng.choice([0.05, 0.7, 1])
        for week_number in range(
            first_week, rng.choice([n_weeks, rng.randint(first_week, n_weeks)])
        ):
            if week_number != 20 and rng.random() < active_probability:
                week_end = start_date + timedelta(weeks=week_number)
                tier = rng.choice([PAID, FREE, TRIAL, None])
                rows.append(
                    connection_row(account_id // 3, account_id % 2, week_end, tier)
                )
    return write_tables(tmp_path_factory.mktemp("long"), connections=rows)


@pytest.mark.parametrize("name", lifecycle.__all__)
def test_results_are_independent_of_page_boundaries(spark, long_history, name):
    assert_matches_sql(spark, getattr(lifecycle, name), long_history)
