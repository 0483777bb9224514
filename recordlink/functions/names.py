"""Column expressions for matching user names.

Two matching rules exist side by side: exact (case, spaces and Unicode form
matter) and ignoring case. Ignoring case uses Spark's ``lower``, which applies
the full Unicode lower-case mapping (``İ`` becomes ``i`` plus U+0307, a final
capital sigma becomes ``ς``) without trimming. ``trimmed_name_key`` also
strips leading and trailing Unicode White_Space, which Spark's ``trim`` does
not do (it removes only the ASCII space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .location import WHITE_SPACE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(name: str | Column) -> Column:
    """Case-insensitive key of a user name: its full Unicode lower case."""
    return F.lower(_col(name))


def unicode_trim(text: str | Column) -> Column:
    """Remove leading and trailing characters with the White_Space property."""
    return F.regexp_replace(_col(text), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def trimmed_name_key(name: str | Column) -> Column:
    """Key that ignores case and surrounding white space."""
    return F.lower(unicode_trim(name))
