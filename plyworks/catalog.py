"""Registry of the reports that can be run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plyworks.archive import queries as archive
from plyworks.clustering import queries as clustering
from plyworks.models import queries as models
from plyworks.moves import queries as moves
from plyworks.plans import queries as plans
from plyworks.players import queries as players

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (archive, moves, players, clustering, models, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
