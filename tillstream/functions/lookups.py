"""Small lookup tables inlined as map expressions to avoid a join or broadcast."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def look_up(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Return the value for ``key`` as the DDL type ``value_type``, or null if it is missing."""
    return F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")[key]
