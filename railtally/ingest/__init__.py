"""Stateless transformations that parse feed frames into typed movement rows."""
