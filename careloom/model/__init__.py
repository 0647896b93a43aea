"""Transformations from a raw health-record export to common data model (CDM) tables."""
