"""Trigger settings shared by the streaming jobs."""

from __future__ import annotations

# Production cadence: a micro-batch every five seconds.
EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}

# The next micro-batch as soon as one ends, to catch up with a feed.
WITHOUT_PAUSE = {"processingTime": "0 seconds"}

# Backfill and tests: process what is there in bounded batches, then stop.
AVAILABLE_NOW = {"availableNow": True}
