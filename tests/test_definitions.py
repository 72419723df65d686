"""Test each query expressible in plain SQL against its SQL definition, on generated and edge-case data."""

import pytest

from rainshed import plans
from rainshed.plans import definitions
from tests.comparison import Dataset, assert_results_equal

DEFINED_PLAN_NAMES = [
    name for name in plans.get_queries() if name in definitions.list_definitions()
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def started(request: pytest.FixtureRequest) -> Dataset:
    """Return a dataset on which the selected queries are already running."""
    dataset = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    dataset.start(case["name"] for case in cases if case["started"] == request.param)
    return dataset


@pytest.mark.parametrize("name", DEFINED_PLAN_NAMES)
def test_query_matches_sql_definition(started, name):
    expected = started.expected(name)
    assert expected.num_rows > 0
    assert_results_equal(started.actual(name), expected)
