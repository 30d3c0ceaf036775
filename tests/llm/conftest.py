import pytest

from cohortlake.operators import joins


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch) -> None:
    """Run a test once on the broadcast join path and once on the shuffle join path."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
