"""Reusable distributed operators that Spark has no single built-in for."""

from marketlens.operators.checks import (
    Assertion,
    accepted_values,
    check_accepted_values,
    check_not_null,
    check_unique,
    not_null,
    run_assertions,
    unique,
)
from marketlens.operators.ntile import exact_ntile, exact_ntiles
from marketlens.operators.versions import add_versions, changes_from_previous

__all__ = [
    "Assertion", "accepted_values", "add_versions", "changes_from_previous",
    "check_accepted_values", "check_not_null", "check_unique", "exact_ntile", "exact_ntiles",
    "not_null", "run_assertions", "unique",
]
