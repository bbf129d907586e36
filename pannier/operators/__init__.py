"""Domain-independent operators: load, script, transfer, merge, audit, and skew-resistant analytics."""
