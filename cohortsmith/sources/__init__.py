"""Readers for source tables and files, and writers for tables consumed downstream."""
