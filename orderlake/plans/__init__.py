"""Multi-step jobs: refresh, incremental curation, merges, compaction."""
