"""A mutable DOM tree of arbitrary depth, used to replay a recording within a task."""

from collections import Counter
from collections.abc import Iterator
from typing import Any

from studwork.functions.json_text import as_integer, as_text


class Node:
    """A DOM node. Siblings form a doubly linked list for O(1) insertion and removal.

    The player stores the node's latest input and scroll events in ``state``.
    """

    __slots__ = (
        "members",
        "id",
        "state",
        "parent",
        "before",
        "after",
        "last_child",
        "_places",
    )

    def __init__(self, members: dict):
        self.members = members
        self.id = as_integer(members.get("id"))
        self.state = {}
        self.parent = self.before = self.after = self.last_child = self._places = None

    def text(self, field_name: str) -> str | None:
        """Return one of the node's fields, such as ``tagName``, as text."""
        return as_text(self.members.get(field_name))

    def children(self) -> list["Node"]:
        """Return the direct children in document order."""
        reversed_children, child = [], self.last_child
        while child:
            reversed_children.append(child)
            child = child.before
        return reversed_children[::-1]

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the root."""
        node = self
        while node:
            yield node
            node = node.parent

    def walk(self) -> Iterator[tuple["Node", int | None]]:
        """Traverse this subtree in pre-order, yielding each node and its sibling index."""
        stack = [(self, None)]
        while stack:
            node, sibling_index = stack.pop()
            yield node, sibling_index
            stack += [(child, index) for index, child in enumerate(node.children())][
                ::-1
            ]

    def locator(self) -> str:
        """Return the XPath-style path from the root, such as ``/body[1]/div[2]``."""
        segments = [
            f"/{node._tag()}[{node.parent._place_of(node) if node.parent else 1}]"
            for node in self.lineage()
        ]
        return "".join(reversed(segments))

    def insert(self, child: "Node", next_sibling: "Node | None" = None) -> None:
        """Insert ``child`` before ``next_sibling`` if that is this node's child, else append it."""
        child.after = (
            next_sibling if next_sibling and next_sibling.parent is self else None
        )
        child.parent = self
        child.before = child.after.before if child.after else self.last_child
        self._join(child.before, child)
        self._join(child, child.after)

    def detach(self) -> None:
        """Remove this node and its subtree from its parent."""
        self.parent._join(self.before, self.after)
        self.parent = None

    def _join(self, left: "Node | None", right: "Node | None") -> None:
        self._places = None
        if left:
            left.after = right
        if right:
            right.before = left
        else:
            self.last_child = left

    def _tag(self) -> str:
        return self.text("tagName") or ""

    def _place_of(self, child: "Node") -> int:
        if self._places is None:
            self._places, tag_counts = {}, Counter()
            for sibling in self.children():
                tag_counts[sibling._tag()] += 1
                self._places[sibling] = tag_counts[sibling._tag()]
        return self._places[child]


class Page:
    """A DOM tree built from a snapshot. Like a player, it ignores invalid mutations."""

    def __init__(self, snapshot: Any = None):
        self._nodes: dict[int, Node] = {}
        self.root = self._build(snapshot) if isinstance(snapshot, dict) else None

    def find(self, node_id: Any) -> Node | None:
        """Return the node with this ID, or None if it is not on the page."""
        return self._nodes.get(as_integer(node_id))

    def walk(self) -> Iterator[tuple[Node, int | None]]:
        """Traverse all nodes from the root using ``Node.walk``."""
        return self.root.walk() if self.root else iter(())

    def apply(self, mutation: dict) -> None:
        """Delete the subtrees in ``removes``, then add or move those in ``adds``, in order."""
        for removal in _filter_dicts(mutation.get("removes")):
            if (subtree_root := self.find(removal.get("id"))) and subtree_root.parent:
                subtree_root.detach()
                for node, _ in subtree_root.walk():
                    self._nodes.pop(node.id, None)
        for addition in _filter_dicts(mutation.get("adds")):
            parent = self.find(addition.get("parentId"))
            tree = addition.get("node")
            if parent and isinstance(tree, dict):
                existing_node = self.find(tree.get("id"))
                if existing_node and existing_node in parent.lineage():
                    continue
                if existing_node:
                    existing_node.detach()
                parent.insert(
                    existing_node or self._build(tree),
                    self.find(addition.get("nextId")),
                )

    def snapshot(self) -> dict | None:
        """Serialize the page in the format used by snapshot events."""
        serialized: dict[Node, dict] = {}
        for node, _ in self.walk():
            has_child_list = node.last_child or isinstance(
                node.members.get("childNodes"), list
            )
            serialized[node] = (
                node.members | {"childNodes": []} if has_child_list else node.members
            )
            if node.parent:
                serialized[node.parent]["childNodes"].append(serialized[node])
        return serialized.get(self.root)

    def _build(self, tree: dict) -> Node:
        """Build nodes from a serialized tree, skipping subtrees whose root ID already exists."""
        subtree_root = Node(tree)
        stack: list[tuple[Node, Node | None]] = [(subtree_root, None)]
        while stack:
            node, parent = stack.pop()
            if node.id is None or self._nodes.setdefault(node.id, node) is node:
                if parent:
                    parent.insert(node)
                children = _filter_dicts(node.members.get("childNodes"))
                stack += [(Node(child), node) for child in reversed(children)]
        return subtree_root


def _filter_dicts(values: Any) -> list[dict]:
    if not isinstance(values, list):
        return []
    return [value for value in values if isinstance(value, dict)]
