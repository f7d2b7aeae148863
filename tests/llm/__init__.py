"""Tests for the training corpus operators. All texts and pages are synthetic."""
