"""Readers and writers for incoming data, exports, stored tables and intermediate results."""
