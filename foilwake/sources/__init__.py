"""Readers and writers for topics, CSV logs, stored tables and recorded captures."""
