"""Jobs that keep the stored models up to date: full and incremental builds, backfills and the nightly run."""
