import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.01")
