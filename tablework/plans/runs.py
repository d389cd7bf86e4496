"""Monitoring jobs over run logs: executions, step results and cost events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators import monitor, quality
from tablework.operators.joins import active_counts
from tablework.plans.common import table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_events").dropDuplicates(["event_id"])


def _executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "executions").dropDuplicates(["execution_id"])


def run_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bytes and runs moved per source (or sink), first and last seen."""
    return monitor.cost_rollup(_events(spark, data_dir))


EVENTS_SQL = "e AS (SELECT DISTINCT ON (event_id) * FROM run_events)"

COST_ROLLUP_SQL = f"""
WITH {EVENTS_SQL}
SELECT CASE WHEN source_signature <> '' THEN source_signature ELSE sink_signature END AS anchor,
       CAST(sum(rows_read) AS BIGINT) AS rows_read, CAST(sum(rows_written) AS BIGINT) AS rows_written,
       CAST(sum(bytes_read) AS BIGINT) AS bytes_read, CAST(sum(bytes_written) AS BIGINT) AS bytes_written,
       count(*) AS run_count, min(coalesce(completed_at, recorded_at)) AS first_seen,
       max(coalesce(completed_at, recorded_at)) AS last_seen
FROM e WHERE NOT (source_signature = '' AND sink_signature = '') GROUP BY 1"""


def run_empty_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources reading rows but writing none, and nodes writing nothing, 3 runs in a row."""
    return monitor.empty_streaks(_events(spark, data_dir), 3)


EMPTY_STREAKS_SQL = f"""
WITH {EVENTS_SQL},
a AS (SELECT 'warehouse_waste' AS kind, source_signature AS anchor, coalesce(completed_at, recorded_at) AS t,
             event_id, rows_read, rows_written FROM e WHERE source_signature <> ''
      UNION ALL
      SELECT 'empty_output', pipeline_id || '::' || node_id, coalesce(completed_at, recorded_at),
             event_id, rows_read, rows_written FROM e WHERE node_id <> ''),
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY kind, anchor
                                                 ORDER BY t DESC NULLS LAST, event_id DESC) <= 3),
g AS (SELECT kind, anchor, count(*) AS n, max(t) AS last_event_at,
             CAST(sum(rows_read) AS BIGINT) AS streak_rows_read,
             bool_and(rows_written = 0) AS none_written, bool_and(rows_read > 0) AS all_read
      FROM l GROUP BY 1, 2)
SELECT kind, anchor, last_event_at, streak_rows_read FROM g
WHERE n = 3 AND none_written AND (kind = 'empty_output' OR all_read)"""


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose latest run read an unusual row count against their history."""
    return monitor.volume_anomalies(_events(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH {EVENTS_SQL},
s AS (SELECT source_signature, event_id, rows_read,
             row_number() OVER (PARTITION BY source_signature
                                ORDER BY coalesce(completed_at, recorded_at) DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY source_signature) AS n
      FROM e WHERE source_signature <> ''),
c AS (SELECT source_signature, rows_read AS cur, n - 1 AS history_runs FROM s WHERE rn = 1 AND n >= 6),
m AS (SELECT source_signature, median(rows_read) AS med FROM s WHERE rn > 1 GROUP BY 1),
d AS (SELECT s.source_signature, median(abs(s.rows_read - m.med)) AS mad
      FROM s JOIN m USING (source_signature) WHERE rn > 1 GROUP BY 1),
j AS (SELECT c.*, CAST(m.med AS DOUBLE) AS med, CAST(d.mad AS DOUBLE) AS mad,
             CASE WHEN m.med > 0 THEN m.med ELSE 1.0 END AS dd
      FROM c JOIN m USING (source_signature) JOIN d USING (source_signature)),
z AS (SELECT *, CASE WHEN mad > 0 THEN 0.6745 * (cur - med) / mad
                     WHEN cur > med THEN 3.5 ELSE -3.5 END AS z FROM j)
SELECT source_signature, CAST(cur AS BIGINT) AS current_rows, med AS median_rows, mad,
       CAST(z AS DOUBLE) AS zscore, CASE WHEN cur < med THEN 'drop' ELSE 'spike' END AS direction,
       CAST((cur - med) / dd * 100 AS DOUBLE) AS pct_change, CAST(history_runs AS BIGINT) AS history_runs
FROM z
WHERE NOT (med = 0 AND cur = 0) AND abs(cur - med) >= 50 AND abs(cur - med) / dd >= 0.5
  AND abs(z) >= 3.5"""


def workflow_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each workflow over its last 50 runs."""
    return monitor.pipeline_health(_executions(spark, data_dir), 50)


def failure_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs classified by error message; runs per workflow and class."""
    runs = _executions(spark, data_dir).filter(monitor.health_status(F.col("status")) == "failed")
    return (runs.withColumn("failure_class", monitor.failure_class(F.col("error_message")))
            .groupBy("workflow_id", "failure_class").agg(F.count(F.lit(1)).alias("runs")))


def step_cardinality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join explosions/collapses, dedupe collapses and filters that dropped all rows."""
    return monitor.cardinality_findings(table(spark, data_dir, "step_results"))


STEP_INPUTS_SQL = """
ok AS (SELECT * FROM step_results WHERE status = 'success' AND row_count IS NOT NULL),
ed AS (SELECT run_id, step_id, unnest(input_steps) AS input_step,
              generate_subscripts(input_steps, 1) AS pos FROM ok),
ins AS (SELECT ed.run_id, ed.step_id, max(i.row_count) AS hi, min(i.row_count) AS lo,
               arg_min(i.row_count, ed.pos) AS first_in, count(*) AS n_in
        FROM ed JOIN ok i ON i.run_id = ed.run_id AND i.step_id = ed.input_step GROUP BY 1, 2),
s AS (SELECT ok.*, lower(step_type) AS type, hi, lo, first_in, n_in FROM ok JOIN ins USING (run_id, step_id))"""

CARDINALITY_SQL = f"""
WITH {STEP_INPUTS_SQL},
k AS (SELECT *, CASE
  WHEN type = 'join' AND n_in >= 2 AND hi > 0 AND row_count >= 10 * hi AND row_count >= 50000 THEN 'join_explosion'
  WHEN type = 'join' AND n_in >= 2 AND lo >= 1000 AND row_count <= 0.05 * lo THEN 'join_collapse'
  WHEN type = 'deduplicate' AND first_in >= 1000 AND row_count <= 0.05 * first_in THEN 'dedupe_collapse'
  WHEN type = 'filter' AND first_in >= 100 AND row_count = 0 THEN 'filter_dropped_all' END AS kind FROM s)
SELECT run_id, workflow_id, step_id, kind, row_count AS rows_out,
       CASE WHEN type IN ('deduplicate', 'filter') THEN first_in ELSE hi END AS rows_in_max,
       CASE WHEN type IN ('deduplicate', 'filter') THEN first_in ELSE lo END AS rows_in_min
FROM k WHERE kind IS NOT NULL"""


def step_row_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-preserving steps whose output count differs from their single input."""
    return monitor.row_delta(table(spark, data_dir, "step_results"))


ROW_DELTA_SQL = f"""
WITH {STEP_INPUTS_SQL}
SELECT run_id, workflow_id, step_id, step_type, first_in AS rows_in, row_count AS rows_out,
       row_count - first_in AS delta
FROM s WHERE len(input_steps) = 1 AND type IN ('transform', 'derived_column', 'rename', 'typecast',
  'sort', 'window', 'schema_mapper', 'embedder') AND row_count <> first_in"""


def run_duration_percentiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p95 duration of successful runs per workflow.

    ``percentile_approx`` keeps a bounded quantile summary per group (merged
    map-side), so memory does not grow with the number of runs; its rank
    error is at most 1 / accuracy of the group size.
    """
    ok = _executions(spark, data_dir).filter((F.lower("status") == "success")
                                             & F.col("duration_ms").isNotNull())
    return ok.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_ms", 0.5, accuracy).cast("long").alias("p50_ms"),
        F.percentile_approx("duration_ms", 0.95, accuracy).cast("long").alias("p95_ms"))


def steps_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each step run, the other executions running when it started, and how many
    of them belong to the same workflow.

    Counts come from an interval sweep (no step x run pairs): runs active at the
    step's start over all workflows and within its workflow, minus the step's
    own run when that run contains the start.
    """
    steps = table(spark, data_dir, "step_results").select("run_id", "step_id", "workflow_id",
                                                         "started_at")
    runs = (_executions(spark, data_dir).filter(F.col("completed_at").isNotNull())
            .select("execution_id", "workflow_id", "started_at", "completed_at"))
    total = active_counts(steps, "started_at", runs, "started_at", "completed_at", [], "_all")
    same = active_counts(total, "started_at", runs, "started_at", "completed_at", ["workflow_id"], "_same")
    own = runs.select(F.col("execution_id").alias("_own_id"), F.col("workflow_id").alias("_own_wf"),
                      F.col("started_at").alias("_own_start"), F.col("completed_at").alias("_own_end"))
    j = same.join(own, same["run_id"] == own["_own_id"], "left")
    inside = (F.col("_own_id").isNotNull() & (F.col("_own_start") <= F.col("started_at"))
              & (F.col("started_at") <= F.col("_own_end")))
    mine = F.when(inside, 1).otherwise(0)
    mine_same = F.when(inside & (F.col("_own_wf") == F.col("workflow_id")), 1).otherwise(0)
    return j.select("run_id", "step_id", "started_at",
                    (F.col("_all") - mine).cast("long").alias("concurrent_runs"),
                    (F.col("_same") - mine_same).cast("long").alias("same_workflow_runs"))


CONCURRENT_SQL = """
WITH x AS (SELECT DISTINCT ON (execution_id) * FROM executions WHERE completed_at IS NOT NULL)
SELECT s.run_id, s.step_id, s.started_at,
  count(x.execution_id) FILTER (WHERE x.execution_id <> s.run_id) AS concurrent_runs,
  count(x.execution_id) FILTER (WHERE x.execution_id <> s.run_id AND x.workflow_id = s.workflow_id)
    AS same_workflow_runs
FROM step_results s LEFT JOIN x ON x.started_at <= s.started_at AND s.started_at <= x.completed_at
GROUP BY s.run_id, s.step_id, s.started_at"""


QUALITY_SUITES = {
    "shop_orders": [
        {"id": "orders_not_null", "type": "not_null", "columns": ["order_id", "customer_id", "price"]},
        {"id": "orders_unique_version", "type": "unique", "columns": ["order_id", "updated_at"]},
        {"id": "orders_currency", "type": "accepted_values", "column": "currency",
         "values": ["USD", "EUR", "GBP"]},
        {"id": "orders_fresh", "type": "freshness", "column": "ingested_at", "max_age_minutes": 1440,
         "now": "2026-07-01 00:00:00"},
        {"id": "orders_volume", "type": "row_count_anomaly", "min": 1},
    ],
    "customer_extract": [
        {"id": "extract_not_null", "type": "not_null", "columns": ["customer_id", "email"]},
        {"id": "extract_unique_key", "type": "unique", "columns": ["customer_id", "extract_date"]},
        {"id": "extract_tier", "type": "accepted_values", "column": "tier",
         "values": ["bronze", "silver", "gold", "platinum"]},
    ],
}


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table-test suites of the order feed and the customer extract and turn
    failed tests into findings with kind, severity and a deterministic id."""
    out = None
    for name, tests in QUALITY_SUITES.items():
        df = table(spark, data_dir, name)
        results = quality.run_table_tests(df, tests)
        total = df.count()
        found = monitor.quality_findings(results, name, F.lit(total))
        out = found if out is None else out.unionByName(found)
    return out


def run_event_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: events, events recorded more than once, and events recorded more
    than an hour after they completed (late records skew time-based monitors)."""
    ev = table(spark, data_dir, "run_events")
    per_event = ev.groupBy("pipeline_id", "event_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("recorded_at") > F.col("completed_at") + F.expr("INTERVAL 1 HOUR")).alias("_late"))
    return per_event.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("_copies") > 1).alias("recorded_twice"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("recorded_late"))


EVENT_HYGIENE_SQL = """
WITH p AS (SELECT pipeline_id, event_id, count(*) AS copies,
                  bool_or(recorded_at > completed_at + INTERVAL 1 HOUR) AS late
           FROM run_events GROUP BY 1, 2)
SELECT pipeline_id, count(*) AS events, count(*) FILTER (WHERE copies > 1) AS recorded_twice,
       count(*) FILTER (WHERE coalesce(late, false)) AS recorded_late
FROM p GROUP BY 1"""
