"""Structured Streaming jobs. Each processes the files that have arrived since its last run and then stops.

No job uses a watermark: a sale can be corrected months later, so late data must never be dropped.
"""
