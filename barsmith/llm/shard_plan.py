"""Plan byte transfers from old shards to new shards and assign blocks to those transfers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence

from barsmith.llm.min_cost_flow import Arc, min_cost_flow

Transfers = dict[int, Counter]
"""Bytes transferred from each old shard to each new shard, including bytes that stay in place."""
Block = tuple[int, int]
"""An (old shard, block index) pair."""

_WITHIN_SITE_COST = 1
_BETWEEN_SITES_COST = 2


def compute_byte_capacities(weights: Sequence[float], total_bytes: int) -> list[int]:
    """Return capacities proportional to ``weights`` that are just large enough to hold ``total_bytes``."""
    if not weights or min(weights) < 0 or not any(weights):
        raise ValueError(
            "capacities must not be negative, and at least one must be positive"
        )
    total_weight = sum(weights)
    return [
        math.floor(total_bytes * weight / total_weight) + (weight > 0)
        for weight in weights
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    sites: Mapping[int, Hashable] | None = None,
) -> Transfers:
    """Plan transfers that minimize total bytes moved, breaking ties by bytes moved between ``sites``.

    Bytes that stay in their shard have zero cost. Moved bytes are routed through a site hub or a more expensive
    global hub, which requires a few arcs per shard instead of one per pair of shards.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new shards cannot hold all the bytes")

    def get_hub_costs(shard: int) -> dict[tuple, int]:
        site_hub = (
            {("hub", "site", sites[shard]): _WITHIN_SITE_COST}
            if sites and shard in sites
            else {}
        )
        return {**site_hub, ("hub", "all"): _BETWEEN_SITES_COST}

    arcs = []
    for src, size in sorted(sizes.items()):
        arcs.append(Arc(("source",), ("old", src), size))
        arcs += [
            Arc(("old", src), head, size, cost)
            for head, cost in {("new", src): 0, **get_hub_costs(src)}.items()
        ]
    for dst, capacity in enumerate(capacities):
        arcs += [Arc(hub, ("new", dst), capacity) for hub in get_hub_costs(dst)]
        arcs.append(Arc(("new", dst), ("sink",), capacity))

    transfers: Transfers = {src: Counter() for src in sizes}
    hub_inflows = defaultdict(list)
    for (tail, head, *_), flow in zip(
        arcs, min_cost_flow(arcs, ("source",), ("sink",))
    ):
        if flow and (tail[0], head[0]) == ("old", "new"):
            transfers[tail[1]][head[1]] += flow
        elif flow and head[0] == "hub":
            hub_inflows[head].append((tail[1], flow))
        while flow and tail[0] == "hub":
            src, available = hub_inflows[tail].pop()
            allocated = min(flow, available)
            transfers[src][head[1]] += allocated
            flow -= allocated
            hub_inflows[tail] += (
                [(src, available - allocated)] if available > allocated else []
            )
    return transfers


def assign_blocks(
    block_sizes: Mapping[Block, int], transfers: Transfers
) -> dict[Block, int]:
    """Assign each block to a new shard, given the block sizes in bytes.

    Blocks are assigned largest first, each to its shard's transfer with the most bytes outstanding. Blocks cannot
    be split, so one that fits no planned destination goes to the shard with the most free capacity. The small
    blocks assigned last balance the shards.
    """
    pending_by_shard = {src: Counter(planned) for src, planned in transfers.items()}
    free_bytes: Counter = Counter()
    for planned in transfers.values():
        free_bytes.update(planned)

    def sort_key(block: Block) -> tuple:
        """Sort shards with no outgoing transfers first, so incoming blocks cannot displace their own."""
        return list(transfers[block[0]]) != [block[0]], -block_sizes[block], block

    assignments = {}
    for block in sorted(block_sizes, key=sort_key):
        size, pending = block_sizes[block], pending_by_shard[block[0]]
        eligible = [dst for dst in pending if free_bytes[dst] >= size]
        assignments[block] = dst = (
            max(eligible, key=pending.get)
            if eligible
            else max(free_bytes, key=free_bytes.get)
        )
        pending[dst] -= size
        free_bytes[dst] -= size
    return assignments
