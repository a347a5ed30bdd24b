"""Tests for the streakline package."""
