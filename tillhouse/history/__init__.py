"""Jobs that track record history: change feeds, merges, upserts, backfills and purges."""
