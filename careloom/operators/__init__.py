"""Generic DataFrame operators, parameterized by column name so they work on any table."""
