"""Tables updated incrementally, with Structured Streaming or one batch at a time.

Orders and coupon logs can arrive days or months late, so late data is never dropped by a watermark. Each table
equals the batch result over all rows seen so far, regardless of arrival order, batch boundaries or restarts.
"""
