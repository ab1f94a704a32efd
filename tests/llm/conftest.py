import pytest

from tests.helpers import NO_BROADCASTS, settings


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def large_plans(spark):
    """Disable automatic broadcast joins to exercise the query plans used for large tables."""
    with settings(spark, NO_BROADCASTS):
        yield
