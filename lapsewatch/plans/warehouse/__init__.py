"""Score table maintenance: constraints, restores, merges, reconciliation and lookups."""
