"""Readers and writers: message stores, the JSON lake, the quarantine and stored tables."""
