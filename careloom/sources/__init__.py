"""Schema definitions, input readers and the warehouse that jobs write to."""
