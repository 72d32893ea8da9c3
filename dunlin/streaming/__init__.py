"""Streaming queries that update tables as feed files arrive between the daily batch runs."""
