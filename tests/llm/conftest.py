import pytest

from worthbook.llm import shards


@pytest.fixture
def as_if_many_shards(monkeypatch):
    """Lower the fan-out to force the multi-stage shuffle normally used for thousands of shards."""
    monkeypatch.setattr(shards, "FAN_OUT", 2)
