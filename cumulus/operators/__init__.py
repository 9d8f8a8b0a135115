"""Domain-neutral DataFrame operators: top-1 per key, key joins, ordered neighbours."""
