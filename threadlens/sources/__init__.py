"""Readers and validators for the job's inputs, and its file sinks."""
