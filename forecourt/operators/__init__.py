"""Shared, skew-resistant DataFrame operators. None concentrates a hot key in a single task."""
