"""Warehouse tables for feedback and tags, and the operations that load them."""
