"""Structured Streaming jobs: trade candles as trades arrive and the live candle table."""
