"""Checks for data the report drops, double-counts or never validates, plus corrected valuations."""
