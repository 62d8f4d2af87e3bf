"""DuckDB reference queries used to test the lineage jobs."""

_GRAPH_CTE = """
datasets AS (SELECT DISTINCT dataset_name FROM catalog_datasets),
edges AS (
    SELECT DISTINCT source_name, target_name FROM lineage_edges
    WHERE source_name IN (FROM datasets) AND target_name IN (FROM datasets)
      AND source_name <> target_name)"""

_REACHABILITY_CTE = f"""{_GRAPH_CTE},
reach AS (
    SELECT * FROM edges
    UNION
    SELECT r.source_name, e.target_name FROM reach r JOIN edges e ON e.source_name = r.target_name
)"""

LINEAGE_REGISTRATION = """
SELECT source_name, target_name, requested_at, 'Process' AS type_name, coalesce(attrs, []) AS attrs,
       CASE WHEN NOT EXISTS (FROM catalog_datasets WHERE dataset_name = source_name)
                THEN 'unknown_source'
            WHEN NOT EXISTS (FROM catalog_datasets WHERE dataset_name = target_name)
                THEN 'unknown_target'
            ELSE 'registered' END AS status
FROM lineage_edges
"""

LINEAGE_JOB_SUMMARY = f"""
SELECT list_filter(attrs, lambda a: a.attr_name = 'job')[1].attr_value AS job_name,
       count(*) AS requests, count(*) FILTER (status <> 'registered') AS refused,
       count(DISTINCT (source_name, target_name)) FILTER (status = 'registered') AS edges,
       count(DISTINCT source_name) FILTER (status = 'registered') AS sources,
       count(DISTINCT target_name) FILTER (status = 'registered') AS targets,
       max(requested_at) AS last_requested
FROM ({LINEAGE_REGISTRATION}) GROUP BY 1
"""

LINEAGE_DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE {_GRAPH_CTE},
paths(source_name, target_name, hops) USING KEY (source_name, target_name) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.source_name, e.target_name, p.hops + 1
    FROM paths p JOIN edges e ON e.source_name = p.target_name
    ANTI JOIN recurring.paths seen
           ON seen.source_name = p.source_name AND seen.target_name = e.target_name)
SELECT source_name AS dataset_name, target_name AS downstream_name, hops,
       source_name NOT IN (SELECT target_name FROM edges) AS from_origin
FROM paths WHERE source_name <> target_name
"""

LINEAGE_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTE},
links AS (SELECT * FROM edges UNION SELECT target_name, source_name FROM edges),
lesser_names AS (
    SELECT dataset_name, dataset_name AS linked FROM datasets
    UNION
    SELECT target_name, linked FROM lesser_names JOIN links ON source_name = dataset_name
    WHERE linked < target_name)
SELECT dataset_name, min(linked) AS group_name,
       count(*) OVER (PARTITION BY min(linked)) AS group_size
FROM lesser_names GROUP BY dataset_name
"""

LINEAGE_CYCLES = f"""
WITH RECURSIVE {_REACHABILITY_CTE}
SELECT source_name AS dataset_name, min(target_name) AS loop_name, count(*) AS loop_size
FROM (SELECT * FROM reach INTERSECT SELECT target_name, source_name FROM reach)
GROUP BY source_name
"""

LINEAGE_REBUILD_ORDER = f"""
WITH RECURSIVE {_REACHABILITY_CTE},
blocked AS (
    SELECT target_name FROM reach
    WHERE source_name IN (SELECT source_name FROM reach WHERE source_name = target_name)),
depths AS (
    SELECT dataset_name, 0 AS depth FROM datasets WHERE dataset_name NOT IN (FROM blocked)
    UNION
    SELECT target_name, depth + 1 FROM depths JOIN edges ON source_name = dataset_name
    WHERE target_name NOT IN (FROM blocked))
SELECT dataset_name, (SELECT count(*) FROM edges WHERE target_name = d.dataset_name) AS inputs,
       dataset_name IN (FROM blocked) AS blocked,
       (SELECT max(depth) FROM depths WHERE dataset_name = d.dataset_name) AS wave
FROM datasets d
"""
