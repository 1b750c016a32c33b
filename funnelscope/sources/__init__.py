"""Readers for the warehouse tables, SQL databases and exported report files."""
