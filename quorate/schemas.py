"""Column lists of the canonical frames passed between jobs."""

TICK_COLUMNS = ["book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "seq"]

INGEST_COLUMNS = [
    "seq", "book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "accepted", "reason",
]

ADMITTED_COLUMNS = [
    "seq", "book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "status", "rejected_by",
]

SERIES_KEYS = ["book", "platform", "rate_name"]

RATE_COLUMNS = ["book", "cycle_ms", "rate_name", "bid", "ask"]
