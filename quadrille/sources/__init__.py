"""Readers for input tables and raw text formats, and writers for job output tables."""
