"""Reusable DataFrame operators: joins, keyed updates, profiles, graphs."""

from .graph import connected_components, star_edges, with_component_size
from .link import bridge_rows, link, name_match, prefix_columns
from .profile import inventory, null_profile, preview, profile
from .update import DuplicateUpdateKeyError, descending, first_per_key, keyed_update

__all__ = [
    "connected_components", "star_edges", "with_component_size",
    "bridge_rows", "link", "name_match", "prefix_columns",
    "inventory", "null_profile", "preview", "profile",
    "DuplicateUpdateKeyError", "descending", "first_per_key", "keyed_update",
]
