"""Readers that turn landed raw data into typed frames: feeds, store exports, topic records, logs."""
