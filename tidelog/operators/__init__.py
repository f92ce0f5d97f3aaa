"""Keyed-log operators built from DataFrame primitives."""
