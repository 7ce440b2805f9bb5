"""Tests for sensorlake."""
