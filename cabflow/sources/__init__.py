"""Reading monthly files and lookups, lineage, and table sinks."""
