"""Helpers for escaped column references and collection literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def collection_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map of ``data_type`` that the optimizer constant-folds into one literal.

    ``lit`` makes several JVM calls per element; this passes the whole collection in one call.
    """
    return F.from_json(F.lit(json.dumps(values, default=str)), data_type)
