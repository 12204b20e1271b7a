"""Look up built-in queries and commands by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from coppice.queries import (
    files,
    measures,
    preparation,
    registry,
    runs,
    scoring,
    streams,
    training,
)


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = public_functions(
    files, preparation, training, scoring, measures, runs, registry, streams
)
