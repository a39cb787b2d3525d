"""Sample corpus fixture."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(data_dir: Path) -> str:
    """Directory containing 1,000 documents, their labels, a benchmark and HTML pages."""
    return str(data_dir / "sf0.01")
