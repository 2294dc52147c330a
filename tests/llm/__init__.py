"""Tests for the text operators."""
