"""Revenue, menu, operations and customer analytics."""
