"""Readers and writers for record, change log and document interchange formats."""
