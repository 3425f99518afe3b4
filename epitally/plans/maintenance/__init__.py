"""Table maintenance jobs: backfill, compaction, incremental refresh and upserts."""
