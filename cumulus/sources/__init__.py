"""Where rows come from and where they go: stored tables, the API, envelopes."""
