"""DataFrame-to-DataFrame operators of the consolidation service."""
