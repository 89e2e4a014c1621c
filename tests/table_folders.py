"""Where the tests find their tables."""

import os


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
