"""The prediction service stream: all tables agree, wherever a run stops."""

import pytest

from parkcast.operators import model as m
from parkcast.plans.occupancy import load_features
from parkcast.streaming import service
from parkcast.tables import read_table

from .conftest import SF0001


@pytest.fixture(scope="module")
def forest(spark):
    whole = m.forest
    try:
        m.forest = lambda trees=200, seed=42: whole(5, seed)  # small, as its quality doesn't matter here
        return m.train_forest(load_features(spark, SF0001))
    finally:
        m.forest = whole


def test_decision_plan_does_not_list_the_names(spark, forest, capsys):
    form, sessions = read_table(spark, SF0001, "form_submissions"), read_table(spark, SF0001, "sessions")
    service.decide(spark, forest, form, sessions).explain(True)
    plan = capsys.readouterr().out
    assert "prediction_value" in plan and not [n for n in m.categories(forest)[0] if n in plan]
