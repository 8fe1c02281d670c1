"""Typed readers for the raw tables and writers for the working tables."""
