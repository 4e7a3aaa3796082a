"""Station naming: how a station (City) name becomes a wide-table column name."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_form(name: Column | str) -> Column:
    """Lower-case, collapse each run of characters outside a-z/0-9 to one underscore, trim underscores.

    ``St. Odran`` becomes ``st_odran``; this is how a City names its wide-table column.
    """
    col = F.col(name) if isinstance(name, str) else name
    collapsed = F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_")
    return F.regexp_replace(collapsed, "^_+|_+$", "")


def column_form_py(name: str) -> str:
    """The same rule for a Python string (used for schema-level column names)."""
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))
