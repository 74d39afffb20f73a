"""Structured Streaming jobs: admission, windowed and exact rates, history upserts, topic and log streams."""
