"""Structured Streaming jobs that keep graph tables up to date as rows arrive."""
