"""Reusable DataFrame operators: validation, change capture, type-2 history,
surrogate-key lookups and load guards."""
