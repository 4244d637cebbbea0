"""Table storage, load strategies and exports to external systems."""
