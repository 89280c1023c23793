"""Community quality metrics for any disjoint labelling.

All metrics start from one table, the *labelled pairs*: each distinct directed
pair ``(src, dst)`` with its number of copies and the labels of both ends.
Per-community sums are grouped aggregations (partial before the shuffle), so
a giant community is never collected into one task, and no metric needs a
cross join of vertices: the pairwise modularity sums reduce to per-community
totals or to running sums.

Definitions, per community c with n vertices:

* ``internal`` = distinct ordered pairs u->w with both ends in c (self-loops
  included, each pair once however many copies);
* ``total_out`` = summed out-degree of c's vertices, every copy counted;
* ``possible`` = n(n-1), null beyond 64 bits; density = 2 internal / possible, 0 when n = 1
  (reciprocal edges can push it above 1);
* separability = internal / (total_out - internal), 0 when nothing leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgraph.functions.numeric import safe_ratio
from labelgraph.operators.neighbors import degrees
from labelgraph.operators.running import exclusive_running_sum
from labelgraph.operators.skew import lookup_join


def labelled_pairs(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``(src, dst, copies, ls, ld)`` for each distinct directed pair."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    lab = labels.select("id", "label")
    with_src = lookup_join(pairs, "src", lab.withColumnRenamed("label", "ls"), "id", hot)
    return lookup_join(with_src, "dst", lab.withColumnRenamed("label", "ld"), "id", hot)


def community_members(labels: DataFrame) -> DataFrame:
    """``(label, size, members)``: members sorted ascending.

    The member list is the requested output, so one row holds a whole
    community; the sizes are computed by partial aggregation alone.
    """
    return labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list("id")).alias("members"))


def community_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def community_table(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None,
                    pairs: DataFrame | None = None) -> DataFrame:
    """One row per community with every count the metrics need.

    Columns: ``label, n, possible, internal, total_out, e_c, in_c`` where
    ``e_c`` counts edge copies inside the community and ``in_c`` sums its
    in-degrees. Density, separability, both statistics and modularity are
    all computed from this table, so the edges are joined to labels once.
    """
    lp = pairs if pairs is not None else labelled_pairs(edges, labels, hot)
    inside = F.col("ls") == F.col("ld")
    per_src = lp.groupBy(F.col("ls").alias("label")).agg(
        F.sum("copies").cast("bigint").alias("total_out"),
        F.sum(F.when(inside, 1).otherwise(0)).cast("bigint").alias("internal"),
        F.sum(F.when(inside, F.col("copies")).otherwise(0)).cast("bigint").alias("e_c"))
    per_dst = lp.groupBy(F.col("ld").alias("label")).agg(F.sum("copies").cast("bigint").alias("in_c"))
    sizes = community_sizes(labels)
    n_wide = F.col("n").cast("decimal(38,0)")
    zero = F.lit(0).cast("bigint")
    return (sizes.join(per_src, "label", "left").join(per_dst, "label", "left")
            .select("label", "n",
                    (n_wide * (n_wide - F.lit(1))).try_cast("bigint").alias("possible"),
                    F.coalesce("internal", zero).alias("internal"),
                    F.coalesce("total_out", zero).alias("total_out"),
                    F.coalesce("e_c", zero).alias("e_c"),
                    F.coalesce("in_c", zero).alias("in_c")))


def community_edge_counts(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None,
                          pairs: DataFrame | None = None) -> DataFrame:
    """``(label, n, possible, internal, total_out)`` per community."""
    return community_table(edges, labels, hot, pairs).select(
        "label", "n", "possible", "internal", "total_out")


def modularity_from_table(table: DataFrame) -> DataFrame:
    """Directed modularity ``sum_c (e_c/m - Out_c In_c / m^2)`` from a community table.

    m is the number of edge copies (the summed out-degrees); null when 0.
    """
    m = table.agg(F.sum("total_out").cast("double").alias("m"))
    term = (F.col("e_c") / F.col("m")
            - (F.col("total_out") / F.col("m")) * (F.col("in_c") / F.col("m")))
    summed = table.crossJoin(m).agg(F.sum(F.when(F.col("m") > 0, term)).alias("modularity"))
    return m.crossJoin(summed).select(
        F.when(F.col("m") > 0, F.coalesce("modularity", F.lit(0.0))).alias("modularity"))


def density_expr():
    return F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        safe_ratio(F.lit(2) * F.col("internal"), F.col("n").cast("double") * (F.col("n") - 1)))


def separability_expr():
    return safe_ratio(F.col("internal"), F.col("total_out") - F.col("internal"))


def community_quality(counts: DataFrame) -> DataFrame:
    """Edge counts with ``density`` and ``separability`` added."""
    return counts.select("*", density_expr().alias("density"),
                         separability_expr().alias("separability"))


def density(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    counts = community_edge_counts(edges, labels, hot)
    return counts.select("label", density_expr().alias("density"))


def separability(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    counts = community_edge_counts(edges, labels, hot)
    return counts.select("label", separability_expr().alias("separability"))


def modularity(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Directed modularity of a labelling, as one row."""
    return modularity_from_table(community_table(edges, labels, hot))


def modularity_ordered_pairs(edges: DataFrame, labels: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """The order-dependent modularity, pairs taken by ascending id.

    ``(P - sum_j in(j) prefix(j) / m) / m`` where P counts distinct same-label
    pairs i->j with i < j and prefix(j) sums the out-degrees of j's community
    members with a smaller id. The prefix is a two-level running sum, so the
    largest community is spread over many tasks.
    """
    lp = labelled_pairs(edges, labels, hot)
    p = lp.agg(F.sum(F.when((F.col("src") < F.col("dst")) & (F.col("ls") == F.col("ld")), 1)
                     .otherwise(0)).cast("double").alias("p"),
               F.sum("copies").cast("double").alias("m"))
    deg = degrees(edges).join(labels.select("id", "label"), "id")
    prefixed = exclusive_running_sum(deg, ["label"], "id", "out_degree", "prefix")
    s = prefixed.agg(F.sum(F.col("in_degree").cast("decimal(38,0)") * F.col("prefix").cast("decimal(38,0)"))
                     .cast("double").alias("s"))
    return p.crossJoin(s).select(
        F.when(F.col("m") > 0, (F.col("p") - F.coalesce("s", F.lit(0.0)) / F.col("m")) / F.col("m"))
        .alias("modularity"))


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """One row ``median``: the middle value, or the mean of the middle two.

    Works on the table of distinct values and their counts, ranked with a
    two-level running sum, so no task sees more than a bucket of values.
    Null on empty input.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    ranked = exclusive_running_sum(counts, [], "v", "c", "before")
    total = counts.agg(F.sum("c").alias("total"))
    lo_rank = F.floor((F.col("total") + 1) / 2)
    hi_rank = F.floor(F.col("total") / 2) + 1
    covers = lambda k: (F.col("before") < k) & (k <= F.col("before") + F.col("c"))
    picked = ranked.crossJoin(total).agg(
        F.max(F.when(covers(lo_rank), F.col("v"))).alias("lo"),
        F.max(F.when(covers(hi_rank), F.col("v"))).alias("hi"))
    return picked.select(((F.col("lo") + F.col("hi")) / 2).cast("double").alias("median"))


def metric_statistics(values: DataFrame, col: str) -> DataFrame:
    """One row ``(max, min, mean, median)`` of ``col``; all null when empty."""
    basic = values.agg(F.max(col).cast("double").alias("max"),
                       F.min(col).cast("double").alias("min"),
                       F.avg(col).cast("double").alias("mean"))
    return basic.crossJoin(exact_median(values, col)).select("max", "min", "mean", "median")


def approx_metric_statistics(values: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """As :func:`metric_statistics` with an approximate median.

    ``percentile_approx`` with ``accuracy`` a gives a value whose rank is
    within count/a of the exact median's rank.
    """
    return values.agg(F.max(col).cast("double").alias("max"),
                      F.min(col).cast("double").alias("min"),
                      F.avg(col).cast("double").alias("mean"),
                      F.percentile_approx(F.col(col), 0.5, accuracy).cast("double").alias("median"))


def community_count(labels: DataFrame) -> DataFrame:
    return labels.agg(F.countDistinct("label").cast("bigint").alias("communities"))


def approx_community_count(labels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct labels."""
    return labels.agg(F.approx_count_distinct("label", rsd).cast("bigint").alias("communities"))


def overlapping_community_count(cover: DataFrame) -> DataFrame:
    """Distinct labels across all vertices' label lists."""
    return (cover.select(F.explode("labels").alias("label"))
            .agg(F.countDistinct("label").cast("bigint").alias("communities")))


def group_agreement(labels: DataFrame, known: DataFrame) -> DataFrame:
    """How well each community matches a known grouping of its vertices.

    ``known`` holds ``(id, group)``, at most one row per id. One row per
    community: ``size``; ``known``, its vertices with a known group; the most
    common known group ``top_group`` (ties to the smallest) and its count
    ``top_count``; and ``purity = top_count / known``, null when no vertex of
    the community has a known group. Counts are aggregated per
    ``(label, group)`` before anything is grouped by community, so a giant
    community is never one task's list.
    """
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    counts = (labels.join(known.select("id", "group"), "id")
              .groupBy("label", "group").agg(F.count(F.lit(1)).alias("c")))
    top = counts.groupBy("label").agg(
        F.sum("c").alias("known"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("group").alias("group"))).alias("_top"))
    zero = F.lit(0).cast("bigint")
    return (sizes.join(top, "label", "left")
            .select("label", "size",
                    F.coalesce(F.col("known"), zero).cast("bigint").alias("known"),
                    F.col("_top.group").alias("top_group"),
                    F.coalesce(-F.col("_top.neg"), zero).cast("bigint").alias("top_count"),
                    safe_ratio(-F.col("_top.neg"), F.col("known"), None).alias("purity")))
