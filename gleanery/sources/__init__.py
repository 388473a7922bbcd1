"""Readers and writers for input tables, file exports, mutable tables and scratch storage."""
