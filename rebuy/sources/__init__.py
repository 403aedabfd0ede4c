"""Readers and writers for the order mart, reviews and published artifacts."""
