"""Small static lookup tables inlined as literal expressions to avoid a join."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a Python list or dict to a single literal of the SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup(mapping: Mapping[str, object], key_column: str, value_type: str) -> Column:
    """Look up the string in ``key_column`` in ``mapping``; return null if the key is missing."""
    return F.try_element_at(
        typed_literal(mapping, f"map<string, {value_type}>"), key_column
    )
