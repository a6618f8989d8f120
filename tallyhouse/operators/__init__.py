"""Reusable table operators built from DataFrame primitives."""
