"""Reports over the order-system tables: each a function from ``Tables`` to a lazy DataFrame."""
