"""Data quality: rules, the suite that counts their violations, row-level violation listings and reports."""
