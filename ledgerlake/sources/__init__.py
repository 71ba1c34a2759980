"""Readers for the raw tables and parsers for the responses stored in them."""
