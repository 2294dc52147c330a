"""Test suite for barloom."""
