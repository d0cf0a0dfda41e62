"""Tests for running jobs on Spark sessions created outside the library."""

import pytest

from highwater.plans.stress import noise_stress_test

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    return session


def test_sets_huge_method_limit_when_unset(plain, awkward):
    noise_stress_test(plain, awkward)
    assert plain.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"


def test_preserves_user_configured_huge_method_limit(plain, awkward):
    plain.conf.set(HUGE_METHOD_LIMIT_KEY, "20000")
    noise_stress_test(plain, awkward)
    assert plain.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
