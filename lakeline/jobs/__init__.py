"""Batch jobs that read and write persisted tables and are safe to rerun after an interruption."""
