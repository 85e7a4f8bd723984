"""Readers for the landed tables, the tick hub stream and vendor CSV drops."""
