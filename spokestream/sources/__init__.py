"""Readers and writers for bus records, feed configuration and the mart."""
