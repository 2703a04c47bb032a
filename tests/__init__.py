"""Tests for tabcluster."""
