"""Readers of landed inputs and stored tables, and the flatteners of landed documents."""
