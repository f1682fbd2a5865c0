"""An adaptive radix tree over byte keys."""

from __future__ import annotations

from collections.abc import Iterator

#: Most children of a node that lists its key bytes, and of one that maps all bytes to places.
LISTED, MAPPED = 16, 48


class Node:
    """A node with the bytes that all keys below it continue with.

    ``keys`` changes its layout as children are added: first the children's key bytes in
    the order of ``children``, then a table from each byte to a child's place plus one,
    and at last nothing, when ``children`` itself has a place for every byte.
    """

    __slots__ = ("path", "keys", "children", "value")

    def __init__(self, path: bytes, value: int | None = None):
        self.path, self.value = path, value
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        place = self.keys.find(byte) if len(self.children) <= LISTED else self.keys[byte] - 1
        return self.children[place] if place >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        n = len(self.children)
        if self.keys is None:
            self.children[byte] = child
            return
        if n == LISTED:
            table = bytearray(256)
            for place, key in enumerate(self.keys):
                table[key] = place + 1
            self.keys = table
        elif n == MAPPED:
            self.children = [self.children[p - 1] if p else None for p in self.keys]
            self.keys = None
            self.children[byte] = child
            return
        if n < LISTED:
            self.keys.append(byte)
        else:
            self.keys[byte] = n + 1
        self.children.append(child)

    def below(self) -> Iterator[Node]:
        return (child for child in self.children if child is not None)


def insert(root: Node, key: bytes, value: int) -> None:
    """Adds a key that the tree doesn't hold yet; ``root`` has an empty path."""
    node, depth = root, 0
    while True:
        if not key.startswith(node.path, depth):
            shared = next((i for i, (a, b) in enumerate(zip(node.path, key[depth:])) if a != b), len(key) - depth)
            lower = Node(node.path[shared + 1 :], node.value)
            lower.keys, lower.children = node.keys, node.children
            branch = node.path[shared]
            node.path, node.value, node.keys, node.children = node.path[:shared], None, bytearray(), []
            node.add(branch, lower)
        depth += len(node.path)
        if depth == len(key):
            node.value = value
            return
        child = node.child(key[depth])
        if child is None:
            node.add(key[depth], Node(key[depth + 1 :], value))
            return
        node, depth = child, depth + 1
