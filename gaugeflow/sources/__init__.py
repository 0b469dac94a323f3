"""Readers and writers: warehouse tables, landed CSV, configuration, payloads."""
