"""Change data capture (CDC) processing: merges, history, backfills and incremental refreshes."""
