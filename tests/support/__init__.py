"""Test helpers: sample data, comparison utilities, and slow but simple reference implementations of the jobs."""
