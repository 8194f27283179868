"""Readers and writers for the shop's files, tables and message streams."""
