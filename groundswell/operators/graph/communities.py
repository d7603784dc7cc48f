"""Parallel Louvain community detection (Blondel et al. 2008) on the similarity graph."""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from groundswell.frames import aggregate, union_all
from groundswell.operators.graph.links import resolve_final_labels, relabel_links
from groundswell.operators.skew import lookup_join
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import Stored, materialize, store

log = logging.getLogger(__name__)

# Modularity changes below this are treated as floating-point error rather than a gain.
_GAIN_TOLERANCE = 1e-12

# A level has converged once a sweep gains less than one link's worth of modularity per this many
# links read. Since modularity is at most 1, this bounds the total work by the size of the graph.
_LINKS_PER_GAIN = 1 << 12

# Sweeps stay aggressive while each reduces the number of movable nodes to at most this fraction.
_MOVE_PROBABILITY_DECAY = 0.95

# Up to this many nodes, sweeping all of them is cheaper than pruning converged communities.
FEW_NODES = 1 << 12

# Approximate number of a node's links per adjacency list, and per salted aggregation bucket.
LINKS_PER_LIST = 1 << 10
LINKS_PER_PIECE = 1 << 16

# Approximate links per task: few enough to aggregate in memory, enough to justify the overhead.
LINKS_PER_TASK = 1 << 19
_MIN_LINKS_PER_TASK = 1 << 14


@dataclass(frozen=True)
class Communities:
    """The community `label` of each linked `node`, and the modularity of that assignment."""

    groups: DataFrame
    modularity: float


class _Level:
    """A weighted graph in which each node represents a community of the previous level."""

    def __init__(self, links: DataFrame) -> None:
        self.links = store(links, inside="sum(if(node = neighbour, weight, 0))")
        self.nodes = store(
            aggregate(self.links.frame, ["node"], label="node", degree="sum(weight)"),
            ends="sum(degree)",
            squares="sum(double(degree) * degree)",
            greatest="max(degree)",
        )
        self.link_ends = self.nodes.figures["ends"] or 0

    @property
    def modularity(self) -> float:
        """The modularity when every node is its own community."""
        if not self.link_ends:
            return 0.0
        loop_weight = self.links.figures["inside"]
        squared_degrees = self.nodes.figures["squares"]
        return loop_weight / self.link_ends - squared_degrees / self.link_ends**2

    def group_nodes(self) -> DataFrame:
        """Move nodes to the adjacent community with the highest gain until modularity converges.

        The last few nodes take longer to converge in larger graphs, so converged communities are
        pruned from later sweeps. Other nodes can still join them.
        """
        nodes = self.nodes.frame
        if not self.link_ends:
            return nodes.select("node", "label")
        optimizer = _LocalMoveState(self)
        state, converged = optimizer.assess(nodes), []
        prev_movable = state.figures["restless"]
        aggressive = True
        for sweep in count(1):
            next_state = state.figures["restless"] and optimizer.improve(
                state, sweep, aggressive
            )
            if not next_state:
                break
            before, after = state.figures, next_state.figures
            state.discard()
            state = next_state
            if after["merit"] - before["merit"] < optimizer.least_gain:
                break
            aggressive = (
                aggressive
                and after["restless"] <= _MOVE_PROBABILITY_DECAY * before["restless"]
            )
            if after["nodes"] > FEW_NODES and 0 < 4 * after["restless"] <= prev_movable:
                pruned, state = optimizer.narrow(state)
                converged.append(pruned)
                prev_movable = after["restless"]
        log.info(
            "%d sweeps; %d swept nodes would still move",
            sweep,
            state.figures["restless"],
        )
        optimizer.discard()
        labels = union_all([*converged, state.frame.select("node", "label")])
        all_nodes = nodes.select("node").join(labels, "node", "left")
        return materialize(
            all_nodes.selectExpr("node", "coalesce(label, node) AS label")
        )

    def coarsen(self, groups: DataFrame) -> "_Level":
        """Build the next level by contracting each community into a single node."""
        relabelled = relabel_links(self.links.frame, groups)
        return _Level(
            aggregate(relabelled, ["node", "neighbour"], weight="sum(weight)")
        )


class _LocalMoveState:
    """State of the local moving phase: the links of a level's nodes that may still move.

    Each pruned community is represented by one fixed node with the total degree of its members.
    """

    def __init__(self, level: _Level) -> None:
        self._link_ends = level.link_ends
        self._has_hubs = level.nodes.figures["greatest"] >= LINKS_PER_PIECE
        nodes = level.nodes.frame
        non_loops = level.links.frame.where("node <> neighbour")
        self._fixed = nodes.limit(0)
        high_degree_nodes = nodes.where(f"degree >= {LINKS_PER_LIST}")
        degrees = materialize(
            high_degree_nodes.selectExpr("node AS neighbour", "degree AS reach")
        )
        links = lookup_join(non_loops, degrees, ["neighbour"], ["node"], "left").fillna(
            0, "reach"
        )
        links = lookup_join(
            links, nodes.drop("label"), ["node"], ["neighbour"], keys_like=non_loops
        )
        # A zero-weight self-loop makes each node's current community one of its candidates.
        self_loop_exprs = (
            "node",
            "degree",
            "node AS neighbour",
            "0L AS weight",
            "degree AS reach",
        )
        self._keep(links.unionByName(nodes.selectExpr(*self_loop_exprs)))

    def _keep(self, links: DataFrame) -> None:
        """Store the links and cache them as adjacency lists by `neighbour`, salted by `reach`.

        The cache preserves its partitioning, so a sweep shuffles only the labels to join them to
        the lists. Lost partitions are recomputed from the stored links.
        """
        self._links = store(links, links="count(*)")
        num_links = self._links.figures["links"]
        self.least_gain = num_links // _LINKS_PER_GAIN / self._link_ends
        min_tasks = min(
            get_shuffle_partitions(links.sparkSession), num_links // _MIN_LINKS_PER_TASK
        )
        self._tasks = max(min_tasks, num_links // LINKS_PER_TASK + 1)
        salt = f"pmod(xxhash64(node), reach div {LINKS_PER_LIST} + 1) AS part"
        adjacency = aggregate(
            self._dealt(self._links.frame.selectExpr("*", salt), "neighbour", "part"),
            ["neighbour", "part"],
            ends="collect_list(struct(node, degree, weight))",
        )
        adjacency = adjacency.select(
            "neighbour", "part", "ends.node", "ends.degree", "ends.weight"
        )
        self._lists = adjacency.cache()

    def _dealt(self, rows: DataFrame, *key: str) -> DataFrame:
        """Repartition link-level rows by `key` so partition size does not grow with the graph."""
        return rows.repartition(self._tasks, *key)

    def discard(self) -> None:
        """Release the cached adjacency lists and the stored links."""
        self._lists.unpersist()
        self._links.discard()

    def _with_fixed(self, nodes: DataFrame) -> DataFrame:
        fixed = self._fixed.selectExpr("*", "true AS is_fixed")
        return union_all(
            [nodes.selectExpr("*", "false AS is_fixed"), fixed], fill_missing=True
        )

    def assess(self, nodes: DataFrame) -> Stored:
        """Find each node's `best` community. `merit` is the current modularity up to a constant.

        Labels and volumes are joined to whole adjacency lists, so links are shuffled only once.
        """
        all_nodes = self._with_fixed(nodes)
        volumes = aggregate(
            all_nodes,
            ["label"],
            volume="sum(degree)",
            fixed_volume="sum(if(is_fixed, degree, 0))",
        )
        neighbours = lookup_join(
            all_nodes, volumes, ["label"], spread_by=["node"]
        ).selectExpr(
            "node AS neighbour",
            f"explode(sequence(0L, degree div {LINKS_PER_LIST})) AS part",
            "is_fixed",
            *volumes.columns,
        )
        labelled_lists = self._lists.join(
            neighbours.hint("shuffle_hash"), ["neighbour", "part"]
        )
        labelled_links = labelled_lists.selectExpr(
            "inline(arrays_zip(node, degree, weight))", "is_fixed", *volumes.columns
        )
        salt = f"pmod(xxhash64(label), degree div {LINKS_PER_PIECE} + 1) AS piece"
        partition_cols = ["node", "piece"] if self._has_hubs else ["node"]
        candidates = aggregate(
            self._dealt(labelled_links.selectExpr("*", salt), *partition_cols),
            [*partition_cols, "degree", *volumes.columns],
            weight="sum(weight)",
            to_fixed="sum(if(is_fixed, weight, 0))",
            is_own="any(weight = 0)",
        )
        gain = (
            f"weight - degree * ((volume - if(is_own, degree, 0)) / {self._link_ends})"
        )
        # Break ties by preferring the current community, then by label hash so all nodes agree.
        score = f"{gain} + 1e-9 * if(is_own, 1, xxhash64(label) / 1e19)"
        # A fixed node has no row, so its gain from another member is attributed to that member.
        fixed_gain = f"to_fixed - degree * (fixed_volume / {self._link_ends})"
        own_volume = "max(if(is_own, volume, NULL))"
        best_moves = aggregate(
            candidates,
            ["node", "degree"],
            own="max(if(is_own, label, NULL))",
            own_gain=f"max(if(is_own, {gain} + {fixed_gain}, NULL))",
            best=f"max_by(label, {score})",
            is_alone=f"{own_volume} = degree",
            step=f"int(signum(max_by(volume, {score}) - {own_volume}))",
        )
        return store(
            best_moves.withColumnRenamed("own", "label"),
            nodes="count(*)",
            restless="count_if(best <> label)",
            merit=f"sum(own_gain) / {self._link_ends}",
        )

    def improve(self, state: Stored, sweep: int, aggressive: bool) -> Stored | None:
        """Run one sweep and return the new state, or None if modularity does not increase.

        Nodes move simultaneously, so neighbours could swap communities indefinitely. Each sweep
        therefore orders the communities by a new hash and allows moves in one direction only. If
        modularity does not increase, the moves are rolled back and the other direction is tried.
        An aggressive sweep first tries allowing every move into a larger community, which forms
        communities in about half as many sweeps.
        """
        up, down = (
            f"xxhash64({sweep}, label) {op} xxhash64({sweep}, best)" for op in "<>"
        )
        extra_rules = (
            [f"step > 0 OR ({up} AND (step = 0 OR NOT is_alone))"] if aggressive else []
        )
        for move_rule in (*extra_rules, up, down):
            label = f"if({move_rule}, best, label) AS label"
            next_state = self.assess(state.frame.selectExpr("node", "degree", label))
            if next_state.figures["merit"] > state.figures["merit"] + _GAIN_TOLERANCE:
                return next_state
            next_state.discard()
        return None

    def narrow(self, state: Stored) -> tuple[DataFrame, Stored]:
        """Prune communities that no node would leave; return their members and the new state."""
        all_nodes = self._with_fixed(
            state.frame.select("node", "degree", "label", "best")
        )
        communities = aggregate(
            all_nodes,
            ["label"],
            is_calm="every(is_fixed OR best = label)",
            smallest="min(node)",
            volume="sum(degree)",
        )
        members = materialize(
            lookup_join(all_nodes, communities, ["label"], spread_by=["node"])
        )
        members = members.selectExpr(
            "*",
            "if(is_calm, smallest, node) AS proxy",
            "if(is_calm, volume, degree) AS reach",
        )
        active = members.where("NOT (is_calm OR is_fixed)").select(
            "node", "degree", "label"
        )
        fixed = members.where("(is_calm OR is_fixed) AND node = proxy")
        self._fixed = materialize(fixed.selectExpr("node", "reach AS degree", "label"))

        self._lists.unpersist()
        stale_tables = (state, self._links)
        links = self._links.frame
        proxies = members.selectExpr("node AS neighbour", "proxy", "reach")
        remaining = lookup_join(
            links.drop("reach"), active, ["node"], ["neighbour"], "left_semi"
        )
        remaining = lookup_join(
            remaining, proxies, ["neighbour"], ["node"], keys_like=links
        )
        self._keep(
            remaining.selectExpr(
                "node", "degree", "proxy AS neighbour", "weight", "reach"
            )
        )
        for table in stale_tables:
            table.discard()
        return members.where("is_calm AND NOT is_fixed").select(
            "node", "label"
        ), self.assess(active)


def find_first_level_communities(links: DataFrame) -> DataFrame:
    """Return the small, dense communities of the first Louvain level as `node` and `label`."""
    return _Level(links.selectExpr("*", "1L AS weight")).group_nodes()


def find_communities(links: DataFrame) -> Communities:
    """Alternate local moving and graph coarsening until modularity stops increasing."""
    level = _Level(links.selectExpr("*", "1L AS weight"))
    singletons, level_labels = level.nodes.frame, []
    while level.link_ends:
        groups = level.group_nodes()
        next_level = level.coarsen(groups)
        level.links.discard()
        if next_level.modularity <= level.modularity + _GAIN_TOLERANCE:
            break
        level_labels.append(groups)
        level = next_level
    return Communities(
        materialize(resolve_final_labels(level_labels or [singletons])),
        level.modularity,
    )
