"""Count-weighted decision diagrams of bit masks, reordered by swapping adjacent levels.

The swap follows Rudell, "Dynamic variable ordering for ordered binary decision diagrams" (1993).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

Weight = tuple[int, ...]


@dataclass(eq=False)
class _Node:
    """A node with the total `weight` of its masks. Terminal and empty nodes have no children."""

    weight: Weight
    clear: "_Node | None" = None
    set: "_Node | None" = None


class Step(NamedTuple):
    """Weights of masks with no earlier bit set: `kept` if `variable` is clear, else `removed`."""

    variable: int
    kept: Weight
    removed: Weight


class CountDiagram:
    """A diagram of mask weights. Level ``i`` tests bit ``order[i]``; equal subgraphs are shared."""

    def __init__(self, weights: Mapping[int, Weight], num_variables: int):
        self.order = list(range(num_variables))
        self._empty = _Node((0,) * len(next(iter(weights.values()))))
        self._levels: list[dict[tuple[_Node, _Node], _Node]] = [{} for _ in self.order]
        terminals = {weight: _Node(weight) for weight in weights.values()}
        nodes = {mask: terminals[weight] for mask, weight in weights.items()}
        for level in reversed(self.order):
            bit = 1 << level
            nodes = {
                low_bits: self._shared(
                    level, nodes.get(low_bits), nodes.get(low_bits | bit)
                )
                for low_bits in {mask & ~bit for mask in nodes}
            }
        self._root = nodes[0]

    def __len__(self) -> int:
        """Return the number of decision nodes."""
        return sum(map(len, self._levels))

    def swap(self, level: int) -> None:
        """Swap the variables at `level` and the next level, leaving other levels unchanged."""
        upper_nodes, self._levels[level], self._levels[level + 1] = (
            self._levels[level],
            {},
            {},
        )
        for node in upper_nodes.values():
            node.clear, node.set = (
                self._shared(level + 1, node.clear.clear, node.set.clear),
                self._shared(level + 1, node.clear.set, node.set.set),
            )
            self._levels[level][node.clear, node.set] = node
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def all_pass_path(self) -> list[Step]:
        """Return the steps on the path where every bit is clear, in the current variable order."""
        steps, node = [], self._root
        for variable in self.order:
            removed_node = node.set or self._empty
            node = node.clear or self._empty
            steps.append(Step(variable, node.weight, removed_node.weight))
        return steps

    def every_order(self) -> Iterator[list[Step]]:
        """Yield the `all_pass_path` of every variable permutation, each one swap from the last."""
        yield self.all_pass_path()
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield self.all_pass_path()

    def _shared(self, level: int, *children: _Node | None) -> _Node:
        child_pair = tuple(child or self._empty for child in children)
        if child_pair == (self._empty, self._empty):
            return self._empty
        weight = tuple(map(add, *(child.weight for child in child_pair)))
        return self._levels[level].setdefault(child_pair, _Node(weight, *child_pair))


def generate_adjacent_swaps(num_items: int) -> Iterator[int]:
    """Yield adjacent swaps that visit every permutation exactly once (Steinhaus-Johnson-Trotter).

    An index ``i`` means swapping the items at ``i`` and ``i + 1``.
    """
    if num_items < 2:
        return
    leftward_swaps = range(num_items - 2, -1, -1)
    rightward_swaps = range(num_items - 1)
    yield from leftward_swaps
    for iteration, swap_index in enumerate(generate_adjacent_swaps(num_items - 1)):
        is_leftmost = iteration % 2 == 0
        yield swap_index + is_leftmost
        yield from rightward_swaps if is_leftmost else leftward_swaps
