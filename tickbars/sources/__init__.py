"""Readers and writers for stored tables, deal files, candle files, reports and job state."""
