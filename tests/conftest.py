from __future__ import annotations

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import settings, start_session
from worthbook.plans.ordered import MIN_HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with start_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: many partitions and no auto-broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_HOT_ROWS_SETTING: "0",
    }
    with settings(spark, overrides):
        yield
