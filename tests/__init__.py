"""Tests of the linkrank library."""
