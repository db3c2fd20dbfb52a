"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellweave.queries import (
    algebra,
    analysis,
    graph,
    layouts,
    learning,
    products,
    text,
    updates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (products, text, layouts, algebra, analysis, updates, graph, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
