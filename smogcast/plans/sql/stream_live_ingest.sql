SELECT * FROM ${live_poll_append}
