"""Readers and writers: stored tables, recorded server answers, topics, CSV and console."""
