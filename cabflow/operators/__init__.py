"""Generic DataFrame operators, independent of the taxi data model."""
