import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_folders) -> str:
    """Return the path to a corpus of 1,000 documents and 250 pages."""
    return str(sample_folders / "sf0.01")
