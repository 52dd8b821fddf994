"""Readers for feeds and tables, and writers for results."""
