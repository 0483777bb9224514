"""Column expressions: location parsing and user-name keys."""

from .location import (
    ELEMENT_FIELDS,
    LOCATION_ARRAY,
    LOCATION_COLUMNS,
    LOCATION_ELEMENT,
    element_count,
    location_elements,
    location_shape,
    looks_like_json_array,
    parse_location_array,
    quarantine_reason,
)
from .names import name_key, trimmed_name_key, unicode_trim

__all__ = [
    "ELEMENT_FIELDS", "LOCATION_ARRAY", "LOCATION_COLUMNS", "LOCATION_ELEMENT",
    "element_count", "location_elements", "location_shape", "looks_like_json_array",
    "parse_location_array", "quarantine_reason", "name_key", "trimmed_name_key",
    "unicode_trim",
]
