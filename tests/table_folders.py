"""Where the tests' tables are."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``, named by ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]
