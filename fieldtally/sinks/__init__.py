"""Writers: versioned tables, bucketed keyed tables, per-run score folders and snapshots."""
