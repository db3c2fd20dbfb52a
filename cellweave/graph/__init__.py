"""Graph algorithms on adjacency matrices, where cell ``(i, j)`` is an edge from ``i`` to ``j``."""
