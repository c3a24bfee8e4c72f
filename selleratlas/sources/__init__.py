"""Readers and writers: typed raw tables, versioned artifacts and JSON reports."""
