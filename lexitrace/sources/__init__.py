"""Readers, the calendar and the stored-table format."""
