"""Where the tests find their sample tables."""

import os

# Folder holding the sample data at several scales (sf0.001, sf0.01, sf0.1) and the odd-rows copy.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)
