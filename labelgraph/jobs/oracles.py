"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Every statement runs over the input tables registered as views under their
own names (``follows``, ``teams``, ``accounts``, ``lineitem``, ``part``,
``sweep_configs``). Iterative algorithms are unrolled: one materialized CTE
per block of each step. The seeded hash is written the same way as the
library's: the first 15 hex digits of an MD5, read as an integer.
"""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------

FOLLOWER_EDGES = "e AS (SELECT src, dst FROM follows)"
NEIGHBOUR_ENTRIES = "nb AS (SELECT src AS id, dst AS nbr FROM e UNION ALL SELECT dst, src FROM e)"
GRAPH_VERTICES = "v AS (SELECT DISTINCT id FROM nb)"
VERTEX_DEGREES = """deg AS (
  SELECT v.id,
         coalesce((SELECT count(*) FROM e WHERE e.dst = v.id), 0) AS in_degree,
         coalesce((SELECT count(*) FROM e WHERE e.src = v.id), 0) AS out_degree
  FROM v)"""
TEAM_LABELS = """lab AS (
  SELECT v.id, coalesce(t.team, v.id) AS label
  FROM v LEFT JOIN (SELECT account_id, min(team_id) AS team FROM teams GROUP BY account_id) t
    ON t.account_id = v.id)"""
COMMUNITY_TABLE = """pairs AS (SELECT src, dst, count(*) AS copies FROM e GROUP BY src, dst),
lp AS (SELECT p.src, p.dst, p.copies, a.label AS ls, b.label AS ld
       FROM pairs p JOIN lab a ON a.id = p.src JOIN lab b ON b.id = p.dst),
ct AS (
  SELECT s.label, s.n,
         s.n * (s.n - 1) AS possible,
         coalesce(o.internal, 0) AS internal,
         coalesce(o.total_out, 0) AS total_out,
         coalesce(o.e_c, 0) AS e_c,
         coalesce(i.in_c, 0) AS in_c
  FROM (SELECT label, count(*) AS n FROM lab GROUP BY label) s
  LEFT JOIN (SELECT ls AS label, sum(copies) AS total_out,
                    sum(CASE WHEN ls = ld THEN 1 ELSE 0 END) AS internal,
                    sum(CASE WHEN ls = ld THEN copies ELSE 0 END) AS e_c
             FROM lp GROUP BY ls) o ON o.label = s.label
  LEFT JOIN (SELECT ld AS label, sum(copies) AS in_c FROM lp GROUP BY ld) i ON i.label = s.label),
q AS (
  SELECT *,
         CASE WHEN n <= 1 THEN 0.0 WHEN possible = 0 THEN 0.0 ELSE 2.0 * internal / possible END AS density,
         CASE WHEN total_out - internal = 0 THEN 0.0 ELSE internal * 1.0 / (total_out - internal) END AS separability
  FROM ct)"""
MODULARITY_OF_CT = """(SELECT CASE WHEN m > 0 THEN sum(e_c / m - (total_out / m) * (in_c / m)) END
   FROM ct, (SELECT sum(total_out)::DOUBLE AS m FROM ct) mm GROUP BY m)"""


def seeded_hash_sql(*parts: str) -> str:
    """DuckDB form of the seeded hash; ``parts`` are SQL expressions."""
    text = " || ':' || ".join(["'42'"] + list(parts))
    return f"('0x' || substr(md5({text}), 1, 15))::BIGINT"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FOLLOWER_BASE = [FOLLOWER_EDGES, NEIGHBOUR_ENTRIES, GRAPH_VERTICES]
TEAM_BASE = FOLLOWER_BASE + [TEAM_LABELS]

# --- graph building ---------------------------------------------------------

ACCOUNT_NAMES_SQL = "SELECT account_id AS id, min(name) AS name FROM accounts GROUP BY account_id"

NAMED_VERTICES_SQL = with_ctes(*FOLLOWER_BASE) + """
SELECT v.id, coalesce(a.name, 'Default') AS name
FROM v LEFT JOIN (SELECT account_id, min(name) AS name FROM accounts GROUP BY account_id) a
  ON a.account_id = v.id"""

UNIT_EDGES_SQL = "SELECT src, dst, 1::BIGINT AS weight FROM follows"

VERTEX_DEGREES_SQL = with_ctes(*FOLLOWER_BASE) + """
SELECT v.id, coalesce(i.c, 0) AS in_degree, coalesce(o.c, 0) AS out_degree,
       coalesce(i.c, 0) + coalesce(o.c, 0) AS degree
FROM v LEFT JOIN (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst) i ON i.id = v.id
       LEFT JOIN (SELECT src AS id, count(*) AS c FROM e GROUP BY src) o ON o.id = v.id"""

NEIGHBOURS_EITHER_SQL = with_ctes(*FOLLOWER_BASE) + """
SELECT id, list_sort(list(nbr)) AS neighbors FROM nb GROUP BY id"""

NEIGHBOURS_OUT_SQL = with_ctes(*FOLLOWER_BASE) + """
SELECT v.id, coalesce(list_sort(o.l), []::BIGINT[]) AS neighbors
FROM v LEFT JOIN (SELECT src AS id, list(dst) AS l FROM e GROUP BY src) o ON o.id = v.id"""

NEIGHBOURS_IN_SQL = with_ctes(*FOLLOWER_BASE) + """
SELECT v.id, coalesce(list_sort(i.l), []::BIGINT[]) AS neighbors
FROM v LEFT JOIN (SELECT dst AS id, list(src) AS l FROM e GROUP BY dst) i ON i.id = v.id"""

# Shared-neighbour weight of each distinct pair: multiset intersection size.
SNN_PAIR_WEIGHTS = """adj AS (SELECT id, nbr, count(*) AS mult FROM nb GROUP BY id, nbr),
pw AS (
  SELECT p.src, p.dst, coalesce(sum(least(a.mult, coalesce(b.mult, 0))), 0) AS weight
  FROM (SELECT DISTINCT src, dst FROM e) p
  LEFT JOIN adj a ON a.id = p.src
  LEFT JOIN adj b ON b.id = p.dst AND b.nbr = a.nbr
  GROUP BY p.src, p.dst),
we AS (SELECT e.src, e.dst, pw.weight FROM e JOIN pw ON pw.src = e.src AND pw.dst = e.dst)"""

SNN_WEIGHTS_SQL = with_ctes(*FOLLOWER_BASE, SNN_PAIR_WEIGHTS) + "SELECT src, dst, weight FROM we"

SNN_PRUNED_SQL = with_ctes(*FOLLOWER_BASE, SNN_PAIR_WEIGHTS) + "SELECT src, dst, weight FROM we WHERE weight <> 0"

KEPT_BOTH = """kept AS (SELECT id FROM v WHERE id IN (SELECT dst FROM e) AND id IN (SELECT src FROM e))"""

SIMPLIFIED_EDGES_SQL = with_ctes(*FOLLOWER_BASE, SNN_PAIR_WEIGHTS, KEPT_BOTH) + """
SELECT src, dst, weight FROM we
WHERE weight <> 0 AND src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)"""

SIMPLIFIED_EDGES_ANY_SQL = SNN_PRUNED_SQL

SIMPLIFIED_VERTICES_SQL = with_ctes(*FOLLOWER_BASE, KEPT_BOTH) + """
SELECT k.id, coalesce(a.name, 'Default') AS name
FROM kept k LEFT JOIN (SELECT account_id, min(name) AS name FROM accounts GROUP BY account_id) a
  ON a.account_id = k.id"""

DIRECTED_WEIGHTS = """dg AS (
  SELECT v.id, coalesce(i.c, 0) AS in_d, coalesce(o.c, 0) AS out_d, coalesce(i.c, 0) + coalesce(o.c, 0) AS d
  FROM v LEFT JOIN (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst) i ON i.id = v.id
         LEFT JOIN (SELECT src AS id, count(*) AS c FROM e GROUP BY src) o ON o.id = v.id),
dw AS (
  SELECT e.src, e.dst,
         1.0 - (u.out_d::DOUBLE * w.in_d::DOUBLE) / (u.d::DOUBLE * w.d::DOUBLE) AS weight
  FROM e JOIN dg u ON u.id = e.src JOIN dg w ON w.id = e.dst)"""

DIRECTED_WEIGHTS_SQL = with_ctes(*FOLLOWER_BASE, DIRECTED_WEIGHTS) + "SELECT src, dst, weight FROM dw"

# --- team labelling and its metrics ------------------------------------------

TEAM_LABELS_SQL = with_ctes(*TEAM_BASE) + "SELECT id, label FROM lab"

COMMUNITY_MEMBERS_SQL = with_ctes(*TEAM_BASE) + """
SELECT label, count(*) AS size, list_sort(list(id)) AS members FROM lab GROUP BY label"""

COMMUNITY_EDGE_COUNTS_SQL = with_ctes(*TEAM_BASE, COMMUNITY_TABLE) + """
SELECT label, n, possible, internal, total_out FROM ct"""

COMMUNITY_DENSITY_SQL = with_ctes(*TEAM_BASE, COMMUNITY_TABLE) + "SELECT label, density FROM q"

COMMUNITY_SEPARABILITY_SQL = with_ctes(*TEAM_BASE, COMMUNITY_TABLE) + "SELECT label, separability FROM q"

TEAM_QUALITY_SQL = with_ctes(*TEAM_BASE, COMMUNITY_TABLE) + """
SELECT label, n, internal, total_out, density, separability FROM q"""

DIRECTED_MODULARITY_SQL = with_ctes(*TEAM_BASE, COMMUNITY_TABLE) + f"""
SELECT {MODULARITY_OF_CT} AS modularity"""

ORDERED_PAIRS_MODULARITY_SQL = with_ctes(*TEAM_BASE) + """,
pairs AS (SELECT DISTINCT src, dst FROM e),
d AS (
  SELECT v.id, l.label,
         coalesce((SELECT count(*) FROM e WHERE e.dst = v.id), 0) AS in_d,
         coalesce((SELECT count(*) FROM e WHERE e.src = v.id), 0) AS out_d
  FROM v JOIN lab l ON l.id = v.id),
pre AS (
  SELECT id, in_d,
         coalesce(sum(out_d) OVER (PARTITION BY label ORDER BY id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prefix
  FROM d),
mm AS (SELECT count(*)::DOUBLE AS m FROM e),
pp AS (SELECT count(*)::DOUBLE AS p FROM pairs JOIN lab a ON a.id = src JOIN lab b ON b.id = dst
       WHERE src < dst AND a.label = b.label)
SELECT CASE WHEN m > 0 THEN (p - (SELECT sum(in_d::HUGEINT * prefix)::DOUBLE FROM pre) / m) / m END AS modularity
FROM mm, pp"""

DENSITY_STATISTICS_SQL = with_ctes(*TEAM_BASE, COMMUNITY_TABLE) + """
SELECT max(density)::DOUBLE AS max, min(density)::DOUBLE AS min, avg(density)::DOUBLE AS mean,
       median(density)::DOUBLE AS median FROM q"""

COMMUNITY_COUNT_SQL = with_ctes(*TEAM_BASE) + "SELECT count(DISTINCT label) AS communities FROM lab"

TEAM_COVER_COUNT_SQL = with_ctes(*FOLLOWER_BASE) + """
SELECT count(DISTINCT team_id) AS communities FROM teams WHERE account_id IN (SELECT id FROM v)"""

TEAM_REPORT_SQL = with_ctes(*TEAM_BASE, COMMUNITY_TABLE) + f"""
SELECT max(separability)::DOUBLE AS separability_max, min(separability)::DOUBLE AS separability_min,
       avg(separability)::DOUBLE AS separability_avg, median(separability)::DOUBLE AS separability_median,
       max(density)::DOUBLE AS density_max, min(density)::DOUBLE AS density_min,
       avg(density)::DOUBLE AS density_avg, median(density)::DOUBLE AS density_median,
       {MODULARITY_OF_CT} AS modularity,
       count(*) AS communities
FROM q"""

LABEL_VOTES = """votes AS (SELECT nb.id, l.label, count(*) AS score FROM nb JOIN lab l ON l.id = nb.nbr
                  GROUP BY nb.id, l.label)"""

LABEL_VOTES_SQL = with_ctes(*TEAM_BASE, LABEL_VOTES) + "SELECT id, label, score FROM votes"

WEIGHTED_LABEL_VOTES_SQL = with_ctes(*TEAM_BASE, DIRECTED_WEIGHTS) + """,
fw AS (SELECT src, dst, floor(weight * 1000000000.0 + 0.5)::BIGINT AS w FROM dw),
nbw AS (SELECT src AS id, dst AS nbr, w FROM fw UNION ALL SELECT dst, src, w FROM fw)
SELECT nbw.id, l.label, sum(w)::BIGINT AS score FROM nbw JOIN lab l ON l.id = nbw.nbr GROUP BY nbw.id, l.label"""

TOP_LABEL_SQL = with_ctes(*TEAM_BASE, LABEL_VOTES) + """
SELECT id, label FROM (
  SELECT id, label, row_number() OVER (PARTITION BY id ORDER BY score DESC, label) AS rn FROM votes)
WHERE rn = 1"""

TOP_LABEL_HASHED_SQL = with_ctes(*TEAM_BASE, LABEL_VOTES) + f"""
SELECT id, label FROM (
  SELECT id, label, row_number() OVER (
      PARTITION BY id ORDER BY score DESC, {seeded_hash_sql("'tie'", "'1'", "id", "label")}, label) AS rn
  FROM votes)
WHERE rn = 1"""

WEIGHTED_PICK_SQL = with_ctes(*TEAM_BASE, LABEL_VOTES) + f""",
run AS (
  SELECT id, label,
         sum(score) OVER (PARTITION BY id ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         sum(score) OVER (PARTITION BY id) AS t
  FROM votes)
SELECT id, min(label) AS label FROM run
WHERE s::HUGEINT * 1152921504606846976::HUGEINT > {seeded_hash_sql("'pick'", "id")}::HUGEINT * t::HUGEINT
GROUP BY id"""

TEAM_FREQUENCY_THRESHOLD_SQL = """
WITH c AS (SELECT account_id AS id, team_id AS label, count(*) AS c FROM teams GROUP BY 1, 2),
t AS (SELECT id, sum(c) AS len FROM c GROUP BY id)
SELECT t.id, coalesce(list_sort(list(c.label) FILTER (WHERE c.c / t.len >= 0.5)), []::BIGINT[]) AS labels
FROM t JOIN c ON c.id = t.id GROUP BY t.id"""

TEAM_DISTINCT_FLOOR_THRESHOLD_SQL = """
WITH c AS (SELECT account_id AS id, team_id AS label, count(*) AS c FROM teams GROUP BY 1, 2),
t AS (SELECT id, count(*) AS d FROM c GROUP BY id)
SELECT t.id, coalesce(list_sort(list(c.label) FILTER (WHERE c.c // t.d >= 0.05)), []::BIGINT[]) AS labels
FROM t JOIN c ON c.id = t.id GROUP BY t.id"""

# --- label propagation, unrolled ---------------------------------------------


def _block_sql(blocks: int, order: str) -> str:
    if blocks == 1:
        return "0"
    if order == "id":
        return f"id % {blocks}"
    return f"{seeded_hash_sql(chr(39) + 'order' + chr(39), 'id')} % {blocks}"


def propagation_ctes(steps: int, blocks: int = 1, order: str = "id", tie: str = "smallest",
                     weighted: bool = False, vertices: str = "v", neighbours: str = "nb") -> list[str]:
    """CTEs that run label propagation and end with ``lab(id, label)``.

    Needs ``e``, ``nb`` and ``v`` (and ``dw`` when ``weighted``). Every block
    of every step is one materialized CTE that reads the previous one, which
    is the block schedule written out: a block's vertices take the best label
    among their neighbour entries, the others keep theirs.
    """
    if weighted:
        entries = """fw AS (SELECT src, dst, floor(weight * 1000000000.0 + 0.5)::BIGINT AS w FROM dw),
ent AS (SELECT src AS id, dst AS nbr, w FROM fw UNION ALL SELECT dst, src, w FROM fw)"""
    else:
        entries = f"ent AS (SELECT id, nbr, 1 AS w FROM {neighbours})"
    ctes = [entries,
            f"bk AS (SELECT id, {_block_sql(blocks, order)} AS b FROM {vertices})",
            "padj AS (SELECT ent.id, ent.nbr, sum(ent.w) AS s, bk.b FROM ent JOIN bk ON bk.id = ent.id "
            "GROUP BY ent.id, ent.nbr, bk.b)",
            f"l0 AS MATERIALIZED (SELECT id, id AS label FROM {vertices})"]
    prev = "l0"
    k = 0
    for step in range(1, steps + 1):
        tie_key = (seeded_hash_sql("'tie'", f"'{step}'", "a.id", "p.label") if tie == "hashed" else "0")
        for b in range(blocks):
            k += 1
            ctes.append(f"""l{k} AS MATERIALIZED (
  SELECT o.id, CASE WHEN bk.b = {b} THEN coalesce(best.label, o.label) ELSE o.label END AS label
  FROM {prev} o JOIN bk ON bk.id = o.id
  LEFT JOIN (SELECT id, label FROM (
      SELECT a.id, p.label, row_number() OVER (
          PARTITION BY a.id ORDER BY sum(a.s) DESC, {tie_key}, p.label) AS rn
      FROM padj a JOIN {prev} p ON p.id = a.nbr
      WHERE a.b = {b}
      GROUP BY a.id, p.label) WHERE rn = 1) best ON best.id = o.id)""")
            prev = f"l{k}"
    ctes.append(f"lab AS (SELECT id, label FROM {prev})")
    return ctes


PREGEL_LABELS_SQL = with_ctes(*FOLLOWER_BASE, *propagation_ctes(5)) + "SELECT id, label FROM lab"

ASYNC_LABELS_SQL = (with_ctes(*FOLLOWER_BASE, *propagation_ctes(5, 2, "id", "hashed"))
                    + "SELECT id, label FROM lab")

ONE_SWEEP_LABELS_SQL = (with_ctes(*FOLLOWER_BASE, *propagation_ctes(1, 2, "id", "hashed"))
                        + "SELECT id, label FROM lab")

SHUFFLED_LABELS_SQL = (with_ctes(*FOLLOWER_BASE, *propagation_ctes(5, 2, "hashed", "hashed"))
                       + "SELECT id, label FROM lab")

DIRECTED_LABELS_SQL = (with_ctes(*FOLLOWER_BASE, DIRECTED_WEIGHTS,
                             *propagation_ctes(5, 2, "id", "hashed", weighted=True))
                       + "SELECT id, label FROM lab")

PREGEL_QUALITY_SQL = with_ctes(*FOLLOWER_BASE, *propagation_ctes(5), COMMUNITY_TABLE) + """
SELECT label, n AS size, density, separability FROM q"""

PREGEL_MODULARITY_SQL = with_ctes(*FOLLOWER_BASE, *propagation_ctes(5), COMMUNITY_TABLE) + f"""
SELECT {MODULARITY_OF_CT} AS modularity, (SELECT count(DISTINCT label) FROM lab) AS communities"""

PREGEL_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({with_ctes(*FOLLOWER_BASE, *propagation_ctes(step))} "
    f"SELECT {step}::INTEGER AS step, id, label FROM lab)" for step in range(1, 6))


def slpa_ctes(steps: int, blocks: int = 2, copies: int = 1) -> list[str]:
    """CTEs that run speaker-listener propagation and end with ``mem(id, memory)``.

    Each neighbour entry (the k-th copy of u in N(v)) speaks the element at
    1-based position ``1 + H('speak', s, v, u, k) mod len`` of u's memory; the
    listener appends ``copies`` times the label spoken most often.
    """
    ctes = [f"bk AS (SELECT id, {_block_sql(blocks, 'id')} AS b FROM v)",
            "adjm AS (SELECT nb.id, nb.nbr, count(*) AS mult, bk.b FROM nb JOIN bk ON bk.id = nb.id "
            "GROUP BY nb.id, nb.nbr, bk.b)",
            "ent AS (SELECT id, nbr, b, unnest(range(1, mult + 1)) AS k FROM adjm)",
            "m0 AS MATERIALIZED (SELECT id, [id] AS memory FROM v)"]
    prev = "m0"
    n = 0
    appended = ", ".join(["best.label"] * copies)
    for step in range(1, steps + 1):
        speak = seeded_hash_sql("'speak'", f"'{step}'", "x.id", "x.nbr", "x.k")
        tie = seeded_hash_sql("'tie'", f"'{step}'", "sp.id", "sp.label")
        for b in range(blocks):
            n += 1
            ctes.append(f"""m{n} AS MATERIALIZED (
  SELECT o.id, CASE WHEN bk.b = {b} AND best.label IS NOT NULL
                    THEN list_concat(o.memory, [{appended}]) ELSE o.memory END AS memory
  FROM {prev} o JOIN bk ON bk.id = o.id
  LEFT JOIN (SELECT id, label FROM (
      SELECT sp.id, sp.label, row_number() OVER (
          PARTITION BY sp.id ORDER BY count(*) DESC, {tie}, sp.label) AS rn
      FROM (SELECT x.id, p.memory[1 + ({speak} % len(p.memory))::BIGINT] AS label
            FROM ent x JOIN {prev} p ON p.id = x.nbr WHERE x.b = {b}) sp
      GROUP BY sp.id, sp.label) WHERE rn = 1) best ON best.id = o.id)""")
            prev = f"m{n}"
    ctes.append(f"mem AS (SELECT id, memory FROM {prev})")
    return ctes


MEMORY_LABEL_COUNTS = """mc AS (
  SELECT id, label, count(*) AS c, any_value(len) AS len, any_value(d) AS d FROM (
    SELECT id, unnest(memory) AS label, len(memory) AS len, len(list_distinct(memory)) AS d FROM mem)
  GROUP BY id, label)"""


def _cover_sql(keep: str) -> str:
    return f"""SELECT id, coalesce(list_sort(list(label) FILTER (WHERE {keep})), []::BIGINT[]) AS labels
FROM mc GROUP BY id"""


SLPA_MEMORY_SQL = with_ctes(*FOLLOWER_BASE, *slpa_ctes(20)) + "SELECT id, memory FROM mem"

SLPA_COVER_SQL = with_ctes(*FOLLOWER_BASE, *slpa_ctes(20), MEMORY_LABEL_COUNTS) + _cover_sql(
    "c::DOUBLE / len >= 0.05")

SLPA_DISTINCT_FLOOR_SQL = with_ctes(*FOLLOWER_BASE, *slpa_ctes(20, copies=2), MEMORY_LABEL_COUNTS) + _cover_sql(
    "c // d >= 0.05")

SLPA_COMMUNITY_COUNT_SQL = with_ctes(*FOLLOWER_BASE, *slpa_ctes(20), MEMORY_LABEL_COUNTS) + """
SELECT count(DISTINCT label) AS communities FROM mc WHERE c::DOUBLE / len >= 0.05"""

SIMPLIFIED_GRAPH = """se AS (SELECT src, dst FROM we
       WHERE weight <> 0 AND src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
snb AS (SELECT src AS id, dst AS nbr FROM se UNION ALL SELECT dst, src FROM se)"""

SIMPLIFIED_PREGEL_LABELS_SQL = with_ctes(
    *FOLLOWER_BASE, SNN_PAIR_WEIGHTS, KEPT_BOTH, SIMPLIFIED_GRAPH,
    *propagation_ctes(5, vertices="kept", neighbours="snb")) + "SELECT id, label FROM lab"

PREGEL_REPORT_SQL = with_ctes(*FOLLOWER_BASE, *propagation_ctes(5), COMMUNITY_TABLE) + f"""
SELECT 'LPA_pregel' AS algorithm, 5::INTEGER AS steps, false AS simplified,
       max(separability)::DOUBLE AS separability_max, min(separability)::DOUBLE AS separability_min,
       avg(separability)::DOUBLE AS separability_avg, median(separability)::DOUBLE AS separability_median,
       max(density)::DOUBLE AS density_max, min(density)::DOUBLE AS density_min,
       avg(density)::DOUBLE AS density_avg, median(density)::DOUBLE AS density_median,
       {MODULARITY_OF_CT} AS modularity,
       count(*) AS communities, NULL::DOUBLE AS r
FROM q"""

EDGE_LINES_SQL = """
SELECT trim(split_part(line, ',', 1), ' \t\r\n')::BIGINT AS src,
       trim(split_part(line, ',', 2), ' \t\r\n')::BIGINT AS dst
FROM edge_lines WHERE line_no > 1 AND trim(line, ' \t\r\n') <> ''"""


EDGE_LINES_WITH_POSITION_SQL = """
SELECT file, line_no,
       trim(split_part(line, ',', 1), ' \t\r\n')::BIGINT AS src,
       trim(split_part(line, ',', 2), ' \t\r\n')::BIGINT AS dst
FROM edge_lines WHERE line_no > 1 AND trim(line, ' \t\r\n') <> ''"""

PREGEL_TEN_STEP_LABELS_SQL = with_ctes(*FOLLOWER_BASE, *propagation_ctes(10)) + "SELECT id, label FROM lab"


PREGEL_TEAM_AGREEMENT_SQL = with_ctes(*FOLLOWER_BASE, *propagation_ctes(5)) + """,
truth AS (SELECT account_id AS id, min(team_id) AS grp FROM teams GROUP BY account_id),
cnt AS (SELECT l.label, t.grp, count(*) AS c FROM lab l JOIN truth t ON t.id = l.id GROUP BY l.label, t.grp),
top AS (SELECT label, sum(c) OVER (PARTITION BY label) AS known, grp, c,
               row_number() OVER (PARTITION BY label ORDER BY c DESC, grp) AS rn FROM cnt),
sz AS (SELECT label, count(*) AS size FROM lab GROUP BY label)
SELECT sz.label, sz.size, coalesce(top.known, 0) AS known, top.grp AS top_team,
       coalesce(top.c, 0) AS top_count, top.c::DOUBLE / top.known AS purity
FROM sz LEFT JOIN top ON top.label = sz.label AND top.rn = 1"""


# --- communities compared ------------------------------------------------------


def _labels_sql(*propagation: str, edges: str = FOLLOWER_EDGES, weighted: bool = False) -> str:
    """A subquery with the ``(id, label)`` result of propagation over ``edges``."""
    base = [edges, NEIGHBOUR_ENTRIES, GRAPH_VERTICES, *([DIRECTED_WEIGHTS] if weighted else [])]
    return f"({with_ctes(*base, *propagation)} SELECT id, label FROM lab)"


_DIRECTED = propagation_ctes(5, 2, "id", "hashed", weighted=True)

COMMUNITY_CHANGES_SQL = f"""
WITH cur AS MATERIALIZED {_labels_sql(*_DIRECTED, weighted=True)},
old AS MATERIALIZED {_labels_sql(*_DIRECTED, weighted=True, edges="""e AS (
  SELECT src, dst FROM follows WHERE followed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')""")},
best AS (SELECT cur.label, old.label AS previous_label, count(*) AS shared,
                row_number() OVER (PARTITION BY cur.label ORDER BY count(*) DESC, old.label) AS rn
         FROM cur JOIN old ON old.id = cur.id GROUP BY cur.label, old.label)
SELECT s.label, s.size, b.previous_label,
       coalesce((SELECT count(*) FROM old WHERE old.label = b.previous_label), 0) AS previous_size,
       coalesce(b.shared, 0) AS shared
FROM (SELECT label, count(*) AS size FROM cur GROUP BY label) s
LEFT JOIN best b ON b.label = s.label AND b.rn = 1"""

COMMUNITY_MAP_SQL = f"""
WITH lab AS MATERIALIZED {_labels_sql(*_DIRECTED, weighted=True)},
fans AS (SELECT b.id, count(DISTINCT a.id) AS followers
         FROM follows f JOIN lab a ON a.id = f.src JOIN lab b ON b.id = f.dst
         WHERE a.label = b.label AND a.id <> b.id GROUP BY b.id),
ranked AS (SELECT lab.label, lab.id AS leader, coalesce(fans.followers, 0) AS followers,
                  count(*) OVER (PARTITION BY lab.label) AS size,
                  row_number() OVER (PARTITION BY lab.label ORDER BY coalesce(fans.followers, 0) DESC, lab.id) AS rn
           FROM lab LEFT JOIN fans ON fans.id = lab.id)
SELECT label, size, leader,
       coalesce((SELECT min(name) FROM accounts WHERE account_id = leader), 'Default') AS leader_name, followers
FROM ranked WHERE rn = 1"""

TEAM_INFORMATION_SQL = """
WITH team AS (SELECT account_id AS id, min(team_id) AS t FROM teams GROUP BY account_id),
both_ AS MATERIALIZED (
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS algorithm, l.label, t.t FROM {labels} l JOIN team t ON t.id = l.id" for name, labels in [
        ("LPA", _labels_sql(*propagation_ctes(5, 2, "id", "hashed"))),
        ("LPA_shuffle", _labels_sql(*propagation_ctes(5, 2, "hashed", "hashed"))),
        ("LPA_pregel", _labels_sql(*propagation_ctes(5))),
        ("LPA_spark", _labels_sql(*propagation_ctes(5))),
        ("DLPA", _labels_sql(*_DIRECTED, weighted=True))]) + """),
n AS (SELECT algorithm, count(*)::DOUBLE AS n FROM both_ GROUP BY algorithm),
p AS (SELECT algorithm, label, t, count(*) / any_value(n) AS p FROM both_ JOIN n USING (algorithm)
      GROUP BY algorithm, label, t),
pl AS (SELECT algorithm, label, sum(p) AS p FROM p GROUP BY algorithm, label),
pt AS (SELECT algorithm, t, sum(p) AS p FROM p GROUP BY algorithm, t),
i AS (SELECT p.algorithm, sum(p.p * ln(p.p / (pl.p * pt.p))) AS i FROM p JOIN pl USING (algorithm, label)
      JOIN pt ON pt.algorithm = p.algorithm AND pt.t = p.t GROUP BY p.algorithm)
SELECT algorithm, n::BIGINT AS vertices,
       2 * i / ((SELECT -sum(p * ln(p)) FROM pl WHERE pl.algorithm = n.algorithm)
                + (SELECT -sum(p * ln(p)) FROM pt WHERE pt.algorithm = n.algorithm)) AS nmi
FROM n JOIN i USING (algorithm)"""

COMMUNITY_SIZES_SQL = with_ctes(*FOLLOWER_BASE, *propagation_ctes(5)) + """
SELECT (2 ** floor(log2(size)))::BIGINT AS min_size, count(*) AS communities, sum(size)::BIGINT AS vertices,
       max(size) AS largest
FROM (SELECT label, count(*) AS size FROM lab GROUP BY label) GROUP BY 1"""


def _filled_labels_sql(steps: int) -> str:
    """Propagation from known teams, one materialized CTE for each step."""
    ctes = [*FOLLOWER_BASE, "team AS (SELECT account_id AS id, min(team_id) AS label FROM teams GROUP BY account_id)",
            "f0 AS (SELECT v.id, team.label, team.label IS NOT NULL AS known FROM v LEFT JOIN team ON team.id = v.id)"]
    for k in range(1, steps + 1):
        ctes.append(f"""f{k} AS MATERIALIZED (
  SELECT o.id, CASE WHEN o.known THEN o.label ELSE coalesce(best.label, o.label) END AS label, o.known
  FROM f{k - 1} o LEFT JOIN (
    SELECT nb.id, p.label, row_number() OVER (PARTITION BY nb.id ORDER BY count(*) DESC, p.label) AS rn
    FROM nb JOIN f{k - 1} p ON p.id = nb.nbr WHERE p.label IS NOT NULL GROUP BY nb.id, p.label) best
  ON best.id = o.id AND best.rn = 1)""")
    return with_ctes(*ctes) + f"SELECT id, label AS team_id FROM f{steps} WHERE NOT known"


MISSING_TEAMS_SQL = _filled_labels_sql(10)


# --- run configurations ------------------------------------------------------

CONFIG_VALIDITY_SQL = """
SELECT config_id, reason IS NULL AS valid, reason FROM (
  SELECT config_id,
         CASE WHEN algorithm IS NULL OR algorithm NOT IN ('LPA', 'LPA_shuffle', 'LPA_pregel', 'LPA_spark', 'DLPA', 'SLPA')
                THEN 'unknown algorithm'
              WHEN steps IS NULL OR steps < 1 THEN 'steps must be at least 1'
              WHEN r IS NOT NULL AND (r < 0 OR r > 1) THEN 'r must lie in [0, 1]'
              WHEN coalesce(metrics, false) AND algorithm = 'SLPA' THEN 'quality metrics need disjoint communities, not SLPA'
         END AS reason
  FROM sweep_configs)"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for the jobs whose result SQL can state."""
    return {
        "vertex_names": ACCOUNT_NAMES_SQL,
        "build_graph_vertices": NAMED_VERTICES_SQL,
        "build_graph_edges": UNIT_EDGES_SQL,
        "degrees": VERTEX_DEGREES_SQL,
        "neighbor_ids": NEIGHBOURS_EITHER_SQL,
        "neighbor_ids_out": NEIGHBOURS_OUT_SQL,
        "neighbor_ids_in": NEIGHBOURS_IN_SQL,
        "snn_weights": SNN_WEIGHTS_SQL,
        "snn_prune": SNN_PRUNED_SQL,
        "simplify_graph": SIMPLIFIED_EDGES_SQL,
        "simplify_graph_any": SIMPLIFIED_EDGES_ANY_SQL,
        "simplified_graph_vertices": SIMPLIFIED_VERTICES_SQL,
        "directed_edge_weights": DIRECTED_WEIGHTS_SQL,
        "team_labels": TEAM_LABELS_SQL,
        "community_members": COMMUNITY_MEMBERS_SQL,
        "community_edge_counts": COMMUNITY_EDGE_COUNTS_SQL,
        "density": COMMUNITY_DENSITY_SQL,
        "separability": COMMUNITY_SEPARABILITY_SQL,
        "team_quality": TEAM_QUALITY_SQL,
        "modularity": DIRECTED_MODULARITY_SQL,
        "modularity_ordered_pairs": ORDERED_PAIRS_MODULARITY_SQL,
        "metric_statistics": DENSITY_STATISTICS_SQL,
        "community_count": COMMUNITY_COUNT_SQL,
        "overlapping_community_count": TEAM_COVER_COUNT_SQL,
        "team_report": TEAM_REPORT_SQL,
        "label_votes": LABEL_VOTES_SQL,
        "label_votes_weighted": WEIGHTED_LABEL_VOTES_SQL,
        "top_label": TOP_LABEL_SQL,
        "top_label_hashed": TOP_LABEL_HASHED_SQL,
        "weighted_pick": WEIGHTED_PICK_SQL,
        "slpa_threshold": TEAM_FREQUENCY_THRESHOLD_SQL,
        "slpa_threshold_distinct_floor": TEAM_DISTINCT_FLOOR_THRESHOLD_SQL,
        "validate_sweep_configs": CONFIG_VALIDITY_SQL,
        "lpa_pregel": PREGEL_LABELS_SQL,
        "lpa_spark": PREGEL_LABELS_SQL,
        "lpa": ASYNC_LABELS_SQL,
        "lpa_one_sweep": ONE_SWEEP_LABELS_SQL,
        "lpa_shuffle": SHUFFLED_LABELS_SQL,
        "dlpa": DIRECTED_LABELS_SQL,
        "lpa_pregel_snapshots": PREGEL_SNAPSHOTS_SQL,
        "community_quality_pregel": PREGEL_QUALITY_SQL,
        "pregel_modularity": PREGEL_MODULARITY_SQL,
        "slpa_memory": SLPA_MEMORY_SQL,
        "slpa": SLPA_COVER_SQL,
        "slpa_distinct_floor": SLPA_DISTINCT_FLOOR_SQL,
        "slpa_community_count": SLPA_COMMUNITY_COUNT_SQL,
        "lpa_pregel_simplified": SIMPLIFIED_PREGEL_LABELS_SQL,
        "run_report_pregel": PREGEL_REPORT_SQL,
        "read_edge_lines": EDGE_LINES_SQL,
        "degrees_stream": VERTEX_DEGREES_SQL,
        "graph_vertices_stream": NAMED_VERTICES_SQL,
        "edge_lines_stream": EDGE_LINES_WITH_POSITION_SQL,
        "lpa_pregel_resume": PREGEL_TEN_STEP_LABELS_SQL,
        "team_agreement": PREGEL_TEAM_AGREEMENT_SQL,
    }
