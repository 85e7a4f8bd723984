"""Writers: versioned tables, replay-safe partition overwrites and compaction."""
