"""Readers for the raw tables and delimited text sinks."""
