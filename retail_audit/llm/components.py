"""Connected components, for groups of near-duplicates."""

from retail_audit.operators.components import component_roots

__all__ = ["component_roots"]
