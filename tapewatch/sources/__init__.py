"""Readers and writers: shipped records, raw log lines and files, symbol
lists, and the sinks the jobs append to."""
