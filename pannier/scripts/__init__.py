"""SQL scripts run by the bundled jobs. Each starts with a comment describing its inputs and outputs."""

from importlib.resources import files
from importlib.resources.abc import Traversable


def script_path(name: str) -> Traversable:
    """Return the path of the bundled script ``name``. Also works when the package is distributed as an archive."""
    return files(__name__) / f"{name}.sql"
