"""Tests for the corpus operators. All texts, pages and archives here are synthetic."""
