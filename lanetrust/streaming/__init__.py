"""Structured Streaming jobs. They use no watermark, as corrections can arrive arbitrarily late."""
