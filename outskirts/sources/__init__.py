"""Readers and writers for tables, raw files, date partitions, models and run history."""
