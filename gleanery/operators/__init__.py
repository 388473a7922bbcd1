"""Generic DataFrame operators with no domain-specific logic for quotes, movies or pages.

All operators assume that keys may be heavily skewed and that column names passed as arguments are
plain identifiers.
"""
