"""Reserved fields in the lake's JSON Lines format.

Each line is standard JSON that any tool can read. JSON cannot distinguish binary from text or a set from a list, and
readers reformat numbers such as `7.90`. Attributes with such values therefore get a lossless copy under `_exact`:

    {"id":"QUJD","price":7.90,"_exact":{"id":{"B":"QUJD"},"price":"7.90"}}
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

EXACT_FIELD = "_exact"
# Side table column for payloads that are not maps and so have no leaf fields to flatten.
UNFLATTENED_FIELD = "_unflattened"

_RESERVED_NAME_PATTERN = "_+(?:exact|unflattened)"


def stored_name(name: str) -> str:
    """Return an attribute's name in the lake, escaping names that match the reserved pattern with an underscore."""
    return f"_{name}" if re.fullmatch(_RESERVED_NAME_PATTERN, name) else name


def to_stored_name(name: Column) -> Column:
    """Apply the same escaping as `stored_name` to a column of names."""
    return regexp_replace(name, rf"\A{_RESERVED_NAME_PATTERN}\z", "_$0")


def from_stored_name(name: Column) -> Column:
    return regexp_replace(name, rf"\A_({_RESERVED_NAME_PATTERN})\z", "$1")
