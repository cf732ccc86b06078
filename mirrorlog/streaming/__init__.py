"""Structured Streaming over change feeds.

Changes and their duplicates can arrive arbitrarily late, so a watermark cannot safely expire state. These sinks
therefore store state in tables and access only the part affected by each micro-batch. Executors keep no state
between batches.
"""
