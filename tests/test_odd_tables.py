"""Every SQL-stated job agrees with its SQL on tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from taskpulse.oracle import ORACLE_SQL
from tests.compare import assert_same, duck
from tests.test_oracle import FLOAT_DIGITS, JOBS, LOOSE_TEXT


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_matches_sql(spark, odd_dir, odd_con, name):
    df = JOBS[name](spark, odd_dir)
    assert_same(df, odd_con, ORACLE_SQL[name], float_digits=FLOAT_DIGITS.get(name), loose_text=name in LOOSE_TEXT)
