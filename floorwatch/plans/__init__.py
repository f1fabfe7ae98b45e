"""Jobs that write: incremental loads, delivery replays and the report run."""
