"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from wardbook.session import defaults_in_force


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to a few rows to expose bugs at batch boundaries."""
    with defaults_in_force(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


@pytest.fixture
def without_python(monkeypatch, capsys):
    """Fail if a plan that is written or collected would run Python on the executors."""

    def with_plan_check(action):
        def wrapper(df):
            df.explain()
            plan = capsys.readouterr().out
            assert not any(name in plan for name in ("Python", "Pandas", "InArrow"))
            return action(df)

        return wrapper

    monkeypatch.setattr(DataFrame, "collect", with_plan_check(DataFrame.collect))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
