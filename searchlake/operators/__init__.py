"""Skew-resistant DataFrame operators for data dominated by a single key, file or group."""
