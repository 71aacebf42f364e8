"""An adaptive radix tree over byte strings of whole fixed-width parts."""

from __future__ import annotations

from collections.abc import Iterator


class Few:
    """Up to 16 branches: their bytes in a row beside the nodes."""

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Few | Indexed:
        at = self.keys.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return Indexed(self).put(byte, node)
        else:
            self.keys.append(byte)
            self.nodes.append(node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.keys, self.nodes, strict=True)


class Indexed:
    """17 to 48 branches: a table from byte to place among the nodes."""

    __slots__ = ("nodes", "place")

    def __init__(self, few: Few):
        self.place, self.nodes = bytearray(b"\xff" * 256), []
        for byte, node in few.items():
            self.put(byte, node)

    def get(self, byte: int) -> Node | None:
        at = self.place[byte]
        return None if at == 255 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        if self.place[byte] != 255:
            self.nodes[self.place[byte]] = node
        elif len(self.nodes) == 48:
            return Direct(self).put(byte, node)
        else:
            self.place[byte] = len(self.nodes)
            self.nodes.append(node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[at]) for byte, at in enumerate(self.place) if at != 255)


class Direct:
    """More than 48 branches: one slot for every byte."""

    __slots__ = ("slots",)

    def __init__(self, indexed: Indexed):
        self.slots: list[Node | None] = [None] * 256
        for byte, node in indexed.items():
            self.slots[byte] = node

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.slots[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.slots) if node is not None)


class Node:
    """The end of a path without branches: ``depth`` bytes of key number ``row`` lead here, and the
    keys ``ends`` are no longer than that."""

    __slots__ = ("branches", "depth", "ends", "row")

    def __init__(self, row: int, depth: int):
        self.row, self.depth, self.ends = row, depth, []
        self.branches: Few | Indexed | Direct = Few()


def shared_length(a: bytes, b: bytes, start: int = 0) -> int:
    """How many bytes ``a`` and ``b`` have in common, if the first ``start`` are known to be equal."""
    stop = min(len(a), len(b))
    if a[start:stop] == b[start:stop]:
        return stop
    differ = int.from_bytes(a[start:stop], "big") ^ int.from_bytes(b[start:stop], "big")
    return stop - (differ.bit_length() + 7) // 8


def build_tree(keys: list[bytes]) -> Node:
    """The tree of all ``keys``; equal keys end at the same node."""
    root = Node(0, 0)
    for row, key in enumerate(keys):
        node = root
        while len(key) > node.depth:
            byte = key[node.depth]
            child = node.branches.get(byte)
            if child is None:
                child = Node(row, len(key))
                node.branches = node.branches.put(byte, child)
            else:
                same = shared_length(key[:child.depth], keys[child.row][:child.depth], node.depth)
                if same < child.depth:  # the path branches or ends within its compressed part
                    fork = Node(child.row, same)
                    fork.branches = fork.branches.put(keys[child.row][same], child)
                    node.branches = node.branches.put(byte, fork)
                    child = fork
            node = child
        node.ends.append(row)
    return root


def top_down(root: Node) -> list[tuple[Node, int]]:
    """Every node with the place of the one above it in this list (-1 for the root), upper ones first."""
    found = [(root, -1)]
    for place, (node, _) in enumerate(found):
        found.extend((child, place) for _, child in node.branches.items())
    return found
