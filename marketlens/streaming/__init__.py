"""Structured Streaming jobs that keep raw tables and marts current."""
