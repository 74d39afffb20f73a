"""quorate: FX quote consolidation as Spark DataFrame and Structured Streaming jobs.

Bid/ask ticks landed from line and JSON feeds are parsed, filtered for price
spikes, kept as bounded expiring per-series histories, priced by consensus and
cross rates under a source quorum, and delivered to a topic, a relational table
and a search index.  Service logs are decoded and routed into daily indexes.
"""

from quorate.settings import Settings

__all__ = ["Settings"]
