"""File-based batch jobs and their command-line interface."""
