"""Batch jobs that incrementally update stored results from a feed with at-least-once delivery."""
