"""Telematics risk scoring and usage-based motor insurance pricing on Apache Spark."""

__version__ = "0.1.0"
