"""Readers, writers and declared schemas for sources and warehouse targets."""
