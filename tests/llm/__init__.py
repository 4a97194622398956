"""Tests for the corpus operators. All texts, pages and addresses used in them are synthetic."""
