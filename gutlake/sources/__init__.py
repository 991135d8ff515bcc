"""Readers for the warehouse tables and for published matrices."""
