"""Where the test tables lie."""

import os


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1) or the odd copy next to it."""
    base = os.environ["TEST_DATA_DIR"]
    if name == "odd":
        return os.path.join(os.path.dirname(base.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(base, "odd")) else os.path.join(base, "odd")
    return os.path.join(base, name)
