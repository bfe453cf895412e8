"""Tick-to-candle pipelines: file jobs, incremental tables, and time, volume and range bars."""
