"""Readers of raw order inputs, schema guards, generators and storage."""
