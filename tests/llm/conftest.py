import pytest

from quoteloom.llm.staging import FILTER_BYTES, LOG_ODDS_ENTRIES, LOOKUP_ENTRIES


@pytest.fixture
def beyond_broadcast(configure) -> None:
    """Lower the broadcast thresholds so that small inputs exercise the non-broadcast code paths."""
    configure(LOOKUP_ENTRIES, 1)
    configure(FILTER_BYTES, 1)
    configure(LOG_ODDS_ENTRIES, 1)


@pytest.fixture(params=["broadcast", "beyond_broadcast"])
def either_way(request) -> None:
    if request.param == "beyond_broadcast":
        request.getfixturevalue("beyond_broadcast")
