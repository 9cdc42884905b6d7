"""Tests for the corpus operators. All texts, names, addresses and credentials in them are synthetic."""
