import pytest

from comeback.llm import corpus


@pytest.fixture
def nothing_broadcast(as_if_large, monkeypatch):
    """Disable broadcast joins so that a test exercises the shuffle joins used for large corpora."""
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
