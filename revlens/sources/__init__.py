"""Readers and writers: review tables, landed lines, archives, manifests, sinks."""
