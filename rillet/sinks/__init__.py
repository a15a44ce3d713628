"""Sinks: key-routed text folders, text lines, topic messages and key-value hashes."""
