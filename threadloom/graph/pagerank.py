"""PageRank on one graph, or on many graphs at once.

Each iteration sets ``rank = reset + (1 - reset) * sum(contributions)``, where a vertex distributes its
rank over its outgoing edges by weight. Dangling vertices (no outgoing edges) contribute nothing.

The ``by`` columns split the edges into separate graphs. Every vertex of every graph gets a unique
integer code, so one job ranks all graphs, a large graph is spread over as many tasks as it needs, and
the iterations shuffle integers instead of the original ids.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, monotonically_increasing_id, stack

from threadloom.graph import iteration
from threadloom.graph.placement import PartitionedEdges, placed
from threadloom.operators.partitioning import join_skewed
from threadloom.sources.scratch import write_snapshot

ITERATIONS = 10
RESET_PROBABILITY = 0.15

# Number of iterations run as one query before the ranks are checkpointed to truncate their lineage.
_ITERATIONS_PER_BLOCK = 10


def pagerank(
    edges: DataFrame,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    vertices: DataFrame | None = None,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    initial_rank: float | None = None,
    normalize: bool = False,
) -> DataFrame:
    """Return ``(*by, id, pagerank)`` for every edge endpoint after a fixed number of iterations.

    ``edges`` is read twice, so it should be materialized or cheap to recompute. ``weight`` names a column
    of positive weights on already merged edges; without it every edge counts once, including parallel
    edges. ``vertices`` adds isolated vertices. Ranks start at ``initial_rank``, which defaults to the
    reset probability. ``normalize`` scales each graph's final ranks to a mean of 1.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    with _prepare_transition_graph(
        edges, by, weight, vertices, reset_probability
    ) as graph:
        ranks, snapshots = (
            graph.first_step(
                reset_probability if initial_rank is None else initial_rank
            ),
            [],
        )
        for n_completed in range(1, iterations):
            if n_completed % _ITERATIONS_PER_BLOCK == 0:
                snapshots.append(graph.links.store(ranks))
                ranks = snapshots[-1].rows
            ranks = graph.step(ranks)
        ranks = graph.named(ranks)
    for snapshot in snapshots:
        snapshot.discard()
    return _normalize_ranks(ranks, by) if normalize else ranks


def converged_pagerank(
    edges: DataFrame,
    *,
    tolerance: float,
    by: Sequence[str] = (),
    weight: str | None = None,
    vertices: DataFrame | None = None,
    reset_probability: float = RESET_PROBABILITY,
    max_blocks: int = 100,
) -> DataFrame:
    """Like ``pagerank``, but iterate until every rank's relative error is provably at most ``tolerance``.

    Iterations run in blocks of ten. Starting from zero, ranks increase monotonically, and the limit is
    the sum of the first block's ranks propagated repeatedly. So if a later block adds at most a fraction
    ``g`` of the first block's rank at every vertex, the relative error before that block was at most ``g``.
    The block itself then multiplies that error bound by at most the ``g`` of the second block.
    """
    rank = col("pagerank")
    with _prepare_transition_graph(
        edges, by, weight, vertices, reset_probability
    ) as graph:
        # Starting from zero, the first iteration yields the reset probability, so ``first_step`` is the second.
        first_block = graph.step(
            graph.first_step(reset_probability), _ITERATIONS_PER_BLOCK - 2
        )
        snapshot = graph.links.store(first_block.withColumn("first_block", rank))
        gains = []
        for _ in iteration.iterations(max_blocks, "PageRank"):
            previous = snapshot
            previous_ranks = previous.rows.select(
                "code", "first_block", rank.alias("before")
            )
            new_ranks = graph.step(previous.rows, _ITERATIONS_PER_BLOCK).join(
                previous_ranks, "code"
            )
            snapshot = graph.links.store(
                new_ranks, gain=F.max((rank - col("before")) / col("first_block"))
            )
            previous.discard()
            gains.append(snapshot.totals["gain"] or 0.0)
            if gains[-1] * min(1.0, gains[0]) <= tolerance:
                break
        ranks = graph.named(snapshot.rows)
    snapshot.discard()
    return ranks


@dataclass(frozen=True)
class _TransitionGraph:
    """A graph prepared for PageRank. ``links`` holds the transition probability ``share`` from ``code`` to ``target``."""

    vertices: DataFrame
    links: PartitionedEdges
    reset: float

    def first_step(self, initial_rank: float) -> DataFrame:
        """Run one iteration from uniform initial ranks, which needs no join."""
        return self._gather(
            self.links.rows.withColumn("pagerank", lit(float(initial_rank)))
        )

    def step(self, ranks: DataFrame, n_iterations: int = 1) -> DataFrame:
        """Run ``n_iterations`` rank updates.

        Links are never reshuffled. Unless there are skewed keys, only the summed contributions are shuffled.
        """
        for _ in range(n_iterations):
            ranks = self._gather(self.links.join(ranks))
        return ranks

    def named(self, ranks: DataFrame) -> DataFrame:
        """Map vertex codes back to their original ids and materialize the ranks."""
        return self.links.store(
            self.vertices.join(ranks.select("code", "pagerank"), "code").drop("code")
        ).rows

    def _gather(self, messages: DataFrame) -> DataFrame:
        rank = self.reset + (1 - self.reset) * F.sum(col("pagerank") * col("share"))
        return messages.groupBy(col("target").alias("code")).agg(rank.alias("pagerank"))


@contextmanager
def _prepare_transition_graph(
    edges: DataFrame,
    by: Sequence[str],
    weight: str | None,
    vertices: DataFrame | None,
    reset: float,
) -> Iterator[_TransitionGraph]:
    if not 0 < reset <= 1:
        raise ValueError("reset_probability must be above 0 and at most 1")
    if weight is None:
        edges = edges.groupBy(*by, "src", "dst").count()
        weight = "count"
    edges = edges.select(*by, "src", "dst", col(weight).cast("double").alias("weight"))
    encoded_vertices = write_snapshot(_encode_vertices(edges, by, vertices))
    with placed(
        _build_transition_links(edges, encoded_vertices.rows, by), ["code"]
    ) as links:
        yield _TransitionGraph(
            encoded_vertices.rows.select("code", *by, "id"), links, reset
        )
    encoded_vertices.discard()


def _encode_vertices(
    edges: DataFrame, by: Sequence[str], vertices: DataFrame | None
) -> DataFrame:
    """Assign each vertex a unique ``code`` and sum its outgoing edge weights as ``out_weight``."""
    endpoints = edges.select(
        *by, stack(lit(2), "src", "weight", "dst", lit(None)).alias("id", "weight")
    )
    if vertices is not None:
        endpoints = endpoints.unionByName(
            vertices.select(*by, "id"), allowMissingColumns=True
        )
    out_weights = endpoints.groupBy(*by, "id").agg(F.sum("weight").alias("out_weight"))
    return out_weights.withColumn("code", monotonically_increasing_id())


def _build_transition_links(
    edges: DataFrame, encoded_vertices: DataFrame, by: Sequence[str]
) -> DataFrame:
    targets = encoded_vertices.select(
        *by, col("id").alias("dst"), col("code").alias("target")
    )
    encoded_edges = edges.join(
        encoded_vertices.withColumnRenamed("id", "src"), ["src", *by]
    ).join(targets, ["dst", *by])
    links = encoded_edges.select(
        "code", "target", (col("weight") / col("out_weight")).alias("share")
    )
    # A zero-weight self-loop keeps every vertex in the ranks, which avoids an outer join per iteration.
    return links.union(encoded_vertices.select("code", "code", lit(0.0)))


def _normalize_ranks(ranks: DataFrame, by: Sequence[str]) -> DataFrame:
    means = ranks.groupBy(*by).agg(avg("pagerank").alias("mean"))
    with_mean = (
        join_skewed(ranks, means, by)
        if by
        else ranks.withColumn("mean", means.scalar())
    )
    return with_mean.select(
        *by, "id", (col("pagerank") / col("mean")).alias("pagerank")
    )
