"""Shared column names and column expressions. All expressions are evaluated in the JVM."""
