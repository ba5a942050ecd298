"""Staged tables and connected components, as the operators of this package use them."""

from ..operators.graph import components, staged

__all__ = ["components", "staged"]
