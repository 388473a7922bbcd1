"""Schemaless JSON collections: insert, find and aggregate commands, and queries modeled on them."""

COLLECTION_KEYS = ("db_name", "coll_name")
