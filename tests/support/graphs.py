"""Reference implementation of connected components using union-find."""

from collections import Counter


def find_expected_components(node_values) -> dict:
    """Map each node to the smallest node in its connected component and the component's size.

    Takes (node, value) pairs. Nodes that share a value other than None are connected.
    """
    parent = {node: node for node, _ in node_values}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    first_node_by_value = {}
    for node, value in node_values:
        if value is not None:
            min_root, max_root = sorted(
                [find(node), find(first_node_by_value.setdefault(value, node))]
            )
            parent[max_root] = min_root
    sizes = Counter(map(find, parent))
    return {node: (find(node), sizes[find(node)]) for node in parent}
