"""Readers for input tables with explicit schemas, and crash-safe output writers."""
