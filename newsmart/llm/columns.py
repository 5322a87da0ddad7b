"""Keep a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, needed: list[str], apply: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """``apply(docs)`` with the columns of ``docs`` and those ``added``, which replace any of the same name.

    ``apply`` sees the ``needed`` columns under their names and all others
    under names that no operator uses, so a column that happens to be called
    like one of an operator's results comes through unharmed.
    """
    kept = [c for c in docs.columns if c not in added]
    hidden = [c if c in needed else f"aside {i}" for i, c in enumerate(kept)]
    result = apply(docs.select(*[F.col(f"`{c}`") for c in kept]).toDF(*hidden))
    return result.select(*[F.col(f"`{name}`") for name in [*hidden, *added]]).toDF(*kept, *added)
