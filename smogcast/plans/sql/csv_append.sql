SELECT * EXCLUDE (fetched_at), fetched_at FROM ${live_poll_append}
