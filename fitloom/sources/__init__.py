"""Readers and writers: point files, synthetic examples, versioned tables and custom sinks."""
