"""Label propagation: synchronous, block-asynchronous, shuffled and directed.

Every algorithm starts with ``label = id`` and runs a fixed number of steps
with no convergence test. In a step the vertices update in ``blocks`` groups,
in order; each block sees the labels the earlier blocks just wrote. One block
is synchronous propagation (every vertex reads the previous step's labels).
A vertex takes the label with the highest score among its neighbour entries:
a count, or for directed propagation the summed integer edge weights. Ties go
to the smallest label, or to the smallest seeded hash ``H('tie', step, id,
label)``. A vertex without neighbours keeps its label.

Plan per block update:

* the adjacency is built once as lists of listeners, persisted by speaker, so a
  speaker's label is joined once for all of them; votes are counted with numpy
  inside the tasks and shuffled once, in packed rows
  (:mod:`labelgraph.operators.vote_lists`);
* the block's new labels are written as Parquet under the checkpoint folder
  and read back, which cuts the lineage and survives executor loss; its
  previous table is deleted once the next one is written. The adjacency is
  sorted by block, so an update skips the cached batches of other blocks.

``updated_labels`` is the same update in Spark expressions. It also takes votes
that were counted before and carries columns along, which runs that end by
themselves or start from known labels need.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgraph.functions.hashing import seeded_hash
from labelgraph.graph import Graph
from labelgraph.operators.neighbors import adjacency, degrees, weighted_adjacency
from labelgraph.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_vertices
from labelgraph.operators.vote_lists import heard_labels, neighbour_lists
from labelgraph.operators.votes import tie_hash
from labelgraph.operators.weights import fixed_point_weights
from labelgraph.plans.block_tables import BlockTables
from labelgraph.session import list_children, materialize, new_scratch_folder, path_exists

ALGORITHMS = ("LPA", "LPA_shuffle", "LPA_pregel", "LPA_spark", "DLPA", "SLPA")


@dataclass(frozen=True)
class Schedule:
    """How vertices are split into update blocks and how ties are broken.

    ``order`` is ``"id"`` (block = id mod blocks) or ``"hashed"`` (block =
    H('order', id) mod blocks, drawn once for all steps). ``tie`` is
    ``"smallest"`` or ``"hashed"``.
    """

    blocks: int = 1
    order: str = "id"
    tie: str = "smallest"

    def block_of(self, id_col: Column) -> Column:
        if self.blocks == 1:
            return F.lit(0)
        if self.order == "id":
            return F.pmod(id_col, F.lit(self.blocks))
        if self.order == "hashed":
            return F.pmod(seeded_hash("order", id_col), F.lit(self.blocks))
        raise ValueError(f"unknown block order {self.order!r}")


SYNCHRONOUS = Schedule(blocks=1, tie="smallest")
ASYNCHRONOUS = Schedule(blocks=2, order="id", tie="hashed")
SHUFFLED = Schedule(blocks=2, order="hashed", tie="hashed")


@dataclass
class PreparedAdjacency:
    """The loop-invariant adjacency, split into cold and hot neighbour rows."""

    cold: DataFrame
    hot_rows: DataFrame | None
    hot_ids: DataFrame | None
    persisted: list = field(default_factory=list)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()


def prepare_adjacency(adj: DataFrame, score: str, schedule: Schedule,
                      hot_ids: DataFrame | None) -> PreparedAdjacency:
    """Persist ``(id, nbr, s, blk)`` once for the whole run.

    A graph without hubs skips the hot branch, so each block update runs
    one join instead of two.
    """
    spark = adj.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = adj.select("id", "nbr", F.col(score).alias("s"),
                      schedule.block_of(F.col("id")).alias("blk"))
    if hot_ids is not None:
        hot_ids = hot_ids.persist(StorageLevel.MEMORY_AND_DISK)
        if hot_ids.isEmpty():
            hot_ids.unpersist()
            hot_ids = None
    if hot_ids is None:
        cold = base.repartition(n, "nbr").sortWithinPartitions("blk").persist(StorageLevel.MEMORY_AND_DISK)
        return PreparedAdjacency(cold, None, None, [cold])
    cold, hot_rows = split_hot_rows(base, hot_ids, n)
    return PreparedAdjacency(cold, hot_rows, hot_ids, [cold, hot_rows, hot_ids])


def split_hot_rows(base: DataFrame, hot_ids: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Persisted ``(cold, hot)`` parts of an adjacency by whether ``nbr`` is hot.

    Cold rows are hash-partitioned by ``nbr`` to meet the label table, hot
    rows by ``id``. The adjacency is computed once: the flagged rows are
    persisted while both parts are written, then released. ``parts``
    is the number of parts into which the votes of ``id`` are cut.
    """
    hot_flag = F.broadcast(hot_ids.select(F.col("id").alias("nbr"), F.lit(True).alias("_hot")))
    flagged = base.join(hot_flag, "nbr", "left").persist(StorageLevel.MEMORY_AND_DISK)
    cold = (with_parts(flagged.where(F.col("_hot").isNull()).drop("_hot").repartition(n, "nbr"), hot_ids)
            .sortWithinPartitions("blk").persist(StorageLevel.MEMORY_AND_DISK))
    hot_rows = (with_parts(flagged.where(F.col("_hot").isNotNull()).drop("_hot").repartition(n, "id"), hot_ids)
                .sortWithinPartitions("blk").persist(StorageLevel.MEMORY_AND_DISK))
    cold.count()
    hot_rows.count()
    flagged.unpersist()
    return cold, hot_rows


def updated_labels(prep: PreparedAdjacency, spoken: DataFrame, own: DataFrame, step: int, schedule: Schedule,
                   block: int = 0, given: DataFrame | None = None, carried: dict[str, str] | None = None) -> DataFrame:
    """New ``(id, label)`` table of the vertices in ``block``.

    ``spoken`` holds the labels that neighbours vote with and ``own`` those of
    the block. ``given`` adds votes ``(id, label, s)`` that were counted before.
    ``carried`` keeps columns of ``own`` under new names, by new name.
    """
    nbr_labels = spoken.select(F.col("id").alias("nbr"), "label")
    listeners = prep.cold if schedule.blocks == 1 else prep.cold.where(F.col("blk") == block)
    cand = listeners.join(nbr_labels, "nbr")
    if prep.hot_rows is not None:
        hot_listeners = prep.hot_rows if schedule.blocks == 1 else prep.hot_rows.where(F.col("blk") == block)
        hot_labels = F.broadcast(nbr_labels.join(
            prep.hot_ids.select(F.col("id").alias("nbr")), "nbr", "left_semi"))
        cand = cand.unionByName(hot_listeners.join(hot_labels, "nbr"))
    carried = carried or {}
    # A vertex's own label has no score, so it only wins without any votes.
    others = own.select("id", "label", F.lit(None).cast("bigint").alias("s"),
                        *[F.col(old).alias(new) for new, old in carried.items()])
    if given is not None:
        others = others.unionByName(given, allowMissingColumns=True)
    votes = deal_by_listener(cand, others, prep.hot_ids)
    return winners(votes, step if schedule.tie == "hashed" else None, list(carried))


def deal_by_listener(cand: DataFrame, others: DataFrame | None, hot_ids: DataFrame | None) -> DataFrame:
    """Votes ``(id, part, label, s)``, shuffled so that all of one ``(id, part)`` are together.

    Totals and winners then need no further shuffle of the votes. Only hubs
    have several parts, as many as they have salts, cut by label. ``cand``
    holds their number as ``parts``; ``others`` adds votes ``(id, label, s)``.
    """
    if hot_ids is None:
        votes = cand.select("id", "label", "s", F.lit(0).alias("part"))
        if others is not None:
            votes = votes.unionByName(others.withColumn("part", F.lit(0)), allowMissingColumns=True)
        return votes.repartition("id")
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("label"), F.col("parts")).cast("int")).otherwise(0)
    votes = cand.select("id", "label", "s", part.alias("part"))
    if others is not None:
        others = with_parts(others, hot_ids).withColumn("part", part).drop("parts")
        votes = votes.unionByName(others, allowMissingColumns=True)
    return votes.repartition("id", "part")


def with_parts(rows: DataFrame, hot_ids: DataFrame) -> DataFrame:
    """``rows`` with the number of parts into which the votes of ``id`` are cut."""
    parts = F.broadcast(hot_ids.select("id", F.col("salts").alias("parts")))
    return rows.join(parts, "id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))


def winners(votes: DataFrame, step: int | None, carried: list[str] | None = None) -> DataFrame:
    """``(id, label)`` with the highest score among the votes of :func:`deal_by_listener`.

    Ties go to the smallest hash for ``step``, or without one to the smallest label.
    """
    carried = carried or []
    kept = [F.max(name).alias(name) for name in carried]
    scored = votes.groupBy("id", "part", "label").agg(F.coalesce(F.sum("s"), F.lit(-1)).alias("score"), *kept)
    tie = tie_hash(step) if step is not None else F.lit(0).cast("bigint")
    key = F.struct((-F.col("score")).alias("neg_score"), tie.alias("tie"), F.col("label"))
    best = scored.groupBy("id", "part").agg(F.min(key).alias("_best"), *kept)
    return (best.groupBy("id").agg(F.min("_best").alias("_best"), *kept)
            .select("id", F.col("_best.label").alias("label"), *carried))


def propagate(spark: SparkSession, vertices: DataFrame, adj: DataFrame, steps: int,
              schedule: Schedule, score: str = "mult", hot_ids: DataFrame | None = None,
              snapshot_steps: tuple[int, ...] = (), start: DataFrame | None = None,
              start_step: int = 0, folder: str | None = None) -> dict[int, DataFrame]:
    """Run ``steps`` steps and return ``{step: labels}`` for the requested steps.

    ``adj`` lists every link from both of its ends.
    The final step is always returned. Label tables are written under
    ``folder`` (a fresh scratch folder by default) as
    ``step=NNNNNN-block=B``; ``start``/``start_step`` continue from a saved
    table. A table is deleted only after its successor is complete, so after
    a stop the newest complete step is always on disk.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    lists = neighbour_lists(adj, score, schedule.block_of, hot_ids)
    folder = folder or new_scratch_folder(spark, "labels")
    wanted = set(snapshot_steps) | {steps}
    initial = start if start is not None else vertices.select("id", F.col("id").alias("label"))
    initial = initial.select("id", "label")
    alone = materialize(initial.join(lists.rows.select(F.col("nbr").alias("id")), "id", "left_anti").distinct(),
                        new_scratch_folder(spark, "without-neighbours"))
    labels = BlockTables(initial, schedule.blocks, schedule.block_of, folder)
    results: dict[int, DataFrame] = {}
    try:
        for step in range(start_step + 1, steps + 1):
            for block in range(schedule.blocks):
                heard = heard_labels(lists, labels.all().withColumnRenamed("label", "said"), block,
                                     step if schedule.tie == "hashed" else None)
                labels.replace(block, step, heard.unionByName(alone.where(schedule.block_of(F.col("id")) == block)))
            if step in wanted:
                results[step] = labels.snapshot()
    finally:
        lists.release()
    return results


def graph_hot_ids(edges: DataFrame, policy: SkewPolicy | None = DEFAULT_POLICY,
                  degree_table: DataFrame | None = None) -> DataFrame | None:
    """Hub vertices for ``edges`` under ``policy``, or ``None`` when there are none.

    The hub set is written once: every salted join of a job reads it.
    ``policy=None`` disables the split.
    """
    if policy is None:
        return None
    deg = degree_table if degree_table is not None else degrees(edges)
    hubs = materialize(hot_vertices(deg, policy), new_scratch_folder(edges.sparkSession, "hubs"))
    return None if hubs.isEmpty() else hubs


def degrees_and_hubs(edges: DataFrame,
                     policy: SkewPolicy | None = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame | None]:
    """The degrees of all vertices, written once, and the hubs among them."""
    deg = materialize(degrees(edges), new_scratch_folder(edges.sparkSession, "degrees"))
    return deg, graph_hot_ids(edges, policy, deg)


def _run(graph: Graph, steps: int, schedule: Schedule, directed: bool,
         policy: SkewPolicy | None, snapshot_steps: tuple[int, ...] = ()) -> dict[int, DataFrame]:
    spark = graph.edges.sparkSession
    deg, hot = degrees_and_hubs(graph.edges, policy)
    if directed:
        adj = weighted_adjacency(fixed_point_weights(graph.edges, hot, deg))
        score = "w"
    else:
        adj = adjacency(graph.edges)
        score = "mult"
    return propagate(spark, graph.vertices, adj, steps, schedule, score, hot, snapshot_steps)


def lpa_pregel(graph: Graph, steps: int, policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Synchronous propagation, ties to the smallest label."""
    return _run(graph, steps, SYNCHRONOUS, False, policy)[steps]


def lpa_spark(graph: Graph, steps: int, policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """The library-style synchronous baseline; with smallest-label ties it is
    the same computation as :func:`lpa_pregel`."""
    return lpa_pregel(graph, steps, policy)


def lpa(graph: Graph, steps: int, blocks: int = 2,
        policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Asynchronous propagation: ``blocks`` blocks by id, seeded tie-breaks."""
    return _run(graph, steps, Schedule(blocks, "id", "hashed"), False, policy)[steps]


def lpa_shuffle(graph: Graph, steps: int, blocks: int = 2,
                policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Asynchronous propagation with a seeded visiting order drawn once."""
    return _run(graph, steps, Schedule(blocks, "hashed", "hashed"), False, policy)[steps]


def dlpa(graph: Graph, steps: int, blocks: int = 2,
         policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Directed propagation: entries vote with their edge's directed weight."""
    return _run(graph, steps, Schedule(blocks, "id", "hashed"), True, policy)[steps]


def lpa_pregel_snapshots(graph: Graph, steps: int,
                         policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """``(step, id, label)`` after every step 1..steps, from one run."""
    snaps = _run(graph, steps, SYNCHRONOUS, False, policy, tuple(range(1, steps + 1)))
    out = None
    for step in sorted(snaps):
        part = snaps[step].select(F.lit(step).cast("int").alias("step"), "id", "label")
        out = part if out is None else out.unionByName(part)
    return out


def run_algorithm(graph: Graph, algorithm: str, steps: int,
                  policy: SkewPolicy | None = DEFAULT_POLICY,
                  snapshot_steps: tuple[int, ...] = ()) -> dict[int, DataFrame]:
    """Disjoint-community algorithm by name, with labels at the requested steps."""
    if algorithm in ("LPA_pregel", "LPA_spark"):
        return _run(graph, steps, SYNCHRONOUS, False, policy, snapshot_steps)
    if algorithm == "LPA":
        return _run(graph, steps, ASYNCHRONOUS, False, policy, snapshot_steps)
    if algorithm == "LPA_shuffle":
        return _run(graph, steps, SHUFFLED, False, policy, snapshot_steps)
    if algorithm == "DLPA":
        return _run(graph, steps, ASYNCHRONOUS, True, policy, snapshot_steps)
    raise ValueError(f"unknown disjoint-community algorithm {algorithm!r}")


def _saved_steps(spark: SparkSession, folder: str, blocks: int) -> list[int]:
    """Steps whose last block table is completely written in ``folder``."""
    done = []
    for name in list_children(spark, folder):
        if name.startswith("step=") and name.endswith(f"-block={blocks - 1}"):
            if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
                done.append(int(name[len("step="):].split("-")[0]))
    return sorted(done)


def lpa_pregel_resumable(graph: Graph, steps: int, state_folder: str,
                         policy: SkewPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Synchronous propagation that saves labels after every step.

    Each step's labels are written to ``state_folder/step=NNNNNN-block=0``;
    the step number is part of the folder name and Spark's ``_SUCCESS``
    marker shows the table is complete. Started again with the same folder,
    the run continues from the newest complete step, so its result equals
    an uninterrupted run's.
    """
    spark = graph.edges.sparkSession
    done = _saved_steps(spark, state_folder, 1)
    last = max((step for step in done if step <= steps), default=0)
    if last == steps:
        return spark.read.parquet(f"{state_folder}/step={steps:06d}-block=0").select("id", "label")
    start = None
    if last:
        start = spark.read.parquet(f"{state_folder}/step={last:06d}-block=0").select("id", "label")
    deg = degrees(graph.edges)
    hot = graph_hot_ids(graph.edges, policy, deg)
    return propagate(spark, graph.vertices, adjacency(graph.edges), steps, SYNCHRONOUS, "mult", hot,
                     start=start, start_step=last, folder=state_folder)[steps]
