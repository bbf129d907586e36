"""Load batch and store configuration from TOML files, so that paths and connections are not hard-coded.

``${NAME}`` in a string expands to the environment variable of that name, which keeps passwords out of the files. See
the README for an example.
"""

import os
import re
import tomllib
from pathlib import Path
from typing import Any

from pannier.functions.sql import ALL_FUNCTIONS
from pannier.operators.feeds import Feed
from pannier.operators.land import Landing
from pannier.plans.batch import Batch
from pannier.sources.jdbc import Database, Slices
from pannier.sources.stores import Folder, Store, Warehouse

# Store classes by the config key that identifies each type.
_STORE_KINDS = {"url": Database, "path": Folder, "database": Warehouse}


def read_config(path: str | Path) -> dict[str, Any]:
    """Parse a TOML file and expand the environment variables in it."""
    return _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def create_store(config: dict[str, Any]) -> Store:
    """Create a ``Database`` from a JDBC ``url``, a ``Folder`` from a ``path`` or a ``Warehouse`` from ``database``."""
    store_classes = [cls for key, cls in _STORE_KINDS.items() if key in config]
    if len(store_classes) != 1:
        raise ValueError(
            f"A store needs exactly one of the keys {', '.join(_STORE_KINDS)}."
        )
    if slices := config.get("slices"):
        config = config | {
            "slices": {
                table: _build_from_config(Slices, spec)
                for table, spec in slices.items()
            }
        }
    return _build_from_config(store_classes[0], config)


def read_batch(path: str | Path) -> Batch:
    """Read a batch config whose keys are the attributes of ``Batch``. Script paths are relative to the config file."""
    config = read_config(path)
    functions = {function.name: function for function in ALL_FUNCTIONS}
    if unknown := set(config.get("functions", [])) - functions.keys():
        raise ValueError(
            f"Unknown functions {sorted(unknown)}; choose from {sorted(functions)}."
        )
    parsed_fields = {
        "landings": [
            _build_from_config(Landing, landing)
            for landing in config.get("landings", [])
        ],
        "feeds": [_build_from_config(Feed, feed) for feed in config.get("feeds", [])],
        "scripts": [
            script if ":/" in script else Path(path).parent / script
            for script in config.get("scripts", [])
        ],
        "functions": [functions[name] for name in config.get("functions", [])],
        "sink": create_store(config.get("sink", {})),
    }
    return _build_from_config(Batch, config | parsed_fields)


def _build_from_config(cls: type, config: dict[str, Any]) -> Any:
    try:
        return cls(**config)
    except TypeError as error:
        raise ValueError(
            f"A {cls.__name__.lower()} has a missing or unknown key: {error}"
        ) from error


def _expand_env_vars(value: Any) -> Any:
    match value:
        case dict():
            return {key: _expand_env_vars(item) for key, item in value.items()}
        case list():
            return [_expand_env_vars(item) for item in value]
        case str():
            return re.sub(r"\$\{(\w+)\}", _environment_variable, value)
    return value


def _environment_variable(found: re.Match) -> str:
    if found[1] not in os.environ:
        raise ValueError(f"The environment variable {found[1]} is not set.")
    return os.environ[found[1]]
