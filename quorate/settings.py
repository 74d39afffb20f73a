"""Tunable settings shared by all jobs, with the service's shipped values as defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Configuration of one consolidation deployment.

    anchor        instrument every cross rate goes through
    min_sources   platforms an instrument needs before it is priced
    max_jump      default spike threshold, a fraction (0.36 is 36 %)
    ttl_ms        idle expiry of a series history
    history       entries retained per series
    interval_ms   calculation period of the exact cycle job
    window_ms     tumbling window of the windowed job
    lateness_ms   how far behind the newest arrival a delivery may be
    zone          local zone of the relational rate table
    chunk_rows    rows per chunk of a sequential fold; a key larger than this
                  is folded as several parallel chunks, exactly (see
                  quorate.operators.fixpoint)
    buckets       parts of a keyed table or stream state; a batch rewrites
                  those it touches, so large tables want more of them
    """

    anchor: str = "USDTRY"
    min_sources: int = 2
    max_jump: float = 0.36
    ttl_ms: int = 10_000
    history: int = 10
    interval_ms: int = 100
    window_ms: int = 5_000
    lateness_ms: int = 60_000
    zone: str = "Europe/Istanbul"
    chunk_rows: int = 1_000_000
    buckets: int = 32
    jump_filter_name: str = "jumpThresholdFilter"
    # Instruments the default jump filter covers when no assignment table is given.
    default_jump_scope: tuple[str, ...] = field(default=("USDTRY", "EURUSD"))


DEFAULTS = Settings()
