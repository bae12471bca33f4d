"""Seeded synthetic datasets of any size, for demos and load tests."""
