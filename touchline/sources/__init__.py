"""Readers and writers: capture lines, match CSV files and the tweet store."""
