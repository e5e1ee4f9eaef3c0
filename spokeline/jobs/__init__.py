"""Batch jobs that publish to topics or maintain catalog tables."""
