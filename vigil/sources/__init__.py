"""Readers and writers: raw logs, exports, CSV files and generated activity."""
