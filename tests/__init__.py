"""Tests for the attrsync library."""
