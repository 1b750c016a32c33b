"""Stage conversion rates: snapshots, backfills and their breakdowns."""
