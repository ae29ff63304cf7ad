"""Incrementally updated stores for risk tables and latest scores."""
