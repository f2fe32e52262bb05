"""Skew-resistant join and ordering utilities that spread hot keys and large groups across tasks."""
