"""Test data, brute-force reference models, and comparison helpers."""
