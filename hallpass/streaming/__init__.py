"""Structured Streaming jobs: attendance counters, access audit, join recording and the
occupancy board, each restartable from its checkpoint."""
