"""Composed jobs: feed collection, loads, quarantine retry and mart refresh."""
