"""DuckDB reference SQL for the queries in ``experiments``."""

_FIELD_CTES = r"""
csv_lines AS (
    SELECT file_id, lines[1] AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines
          FROM result_files WHERE file_name LIKE '%.csv')
), json_files AS (
    SELECT file_id, CASE json_type(document) WHEN 'ARRAY' THEN document::JSON[] ELSE [document] END
                    AS objects
    FROM (SELECT file_id, try_cast(body AS JSON) AS document
          FROM result_files WHERE file_name LIKE '%.json')
), raw_records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
           string_split(header, ',') AS names, string_split(line, ',') AS texts
    FROM csv_lines WHERE line NOT IN ('', header) AND len(names) = len(texts)
    UNION ALL
    SELECT file_id, row_no, json_keys(object), json_extract_string(object, '$.*')
    FROM (
        SELECT file_id, unnest(objects) AS object, generate_subscripts(objects, 1) AS row_no
        FROM json_files
        WHERE list_bool_and([json_type(o) = 'OBJECT'
                                 AND list_has_all(['VARCHAR'], json_type(o, '$.*'))
                             FOR o IN objects])
    )
), candidates AS (
    SELECT file_id, row_no, replace(lower(unnest(names)), ' ', '_') AS field_name,
           unnest(texts) AS field_value, generate_subscripts(names, 1) AS place
    FROM raw_records
    UNION ALL
    SELECT file_id, row_no, param_name, param_value, 0
    FROM raw_records JOIN result_files USING (file_id) JOIN experiment_params USING (experiment_id)
    WHERE param_name <> 'batch'
), fields AS (
    SELECT file_id, row_no, field_name, result_type, field_value, place = 0 AS from_settings
    FROM candidates JOIN result_files USING (file_id)
    QUALIFY place = max(place) OVER (PARTITION BY file_id, row_no, field_name)
), records AS (
    SELECT file_id, row_no, f.result_type,
           map_from_entries(list((field_name, field_value)) FILTER (field_name IS NOT NULL))
               AS merged,
           map_from_entries(list((field_name, field_value)) FILTER (NOT from_settings)) AS own
    FROM raw_records JOIN result_files f USING (file_id) LEFT JOIN fields USING (file_id, row_no)
    WHERE f.result_type IN ('performance_offline', 'performance_online') GROUP BY ALL
)"""


def _natural_sort_key_sql(expr: str) -> str:
    segments = f"regexp_extract_all({expr}, '^[^0-9]*[0-9]*|[^0-9]+[0-9]*')"
    numeric_part = "coalesce(try_cast(regexp_extract(run, '[0-9]+') AS HUGEINT), -1)"
    return f"[(rtrim(run, '0123456789'), {numeric_part}) FOR run IN {segments}] NULLS FIRST"


def _parse_integer_sql(expr: str, max_digits: int) -> str:
    is_integer = f"regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS BIGINT) END"


def _parse_double_sql(json_expr: str) -> str:
    is_number = f"json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast({json_expr} AS DOUBLE) END"


READ_RESULTS = f"WITH {_FIELD_CTES} SELECT * FROM fields"

_SORT_KEYS = (
    "dataset",
    "device",
    "format",
    "precision",
    "batch",
    "concurrency",
    "inferences/second",
)
_NATURAL_ORDER = ", ".join(
    _natural_sort_key_sql(f"merged['{key}']") for key in _SORT_KEYS
)
_SORT_COLUMNS = ", ".join(
    f"""merged['{key}'] AS "{key.replace("/", "_per_")}\"""" for key in _SORT_KEYS
)

SUMMARIZE_SERVING_RESULTS = f"""
WITH {_FIELD_CTES}
SELECT result_type,
       row_number() OVER (PARTITION BY result_type ORDER BY {_NATURAL_ORDER}, file_id,
                          row_no) AS sort_no,
       file_id, row_no, {_SORT_COLUMNS}
FROM records
"""

TOTAL_LATENCY = f"""
WITH {_FIELD_CTES}, parted AS (
    SELECT *, [{_parse_integer_sql("coalesce(own[part], '0')", 15)} FOR part IN [
        'client_send', 'network+server_send/recv', 'server_queue', 'server_compute',
        'server_compute_input', 'server_compute_infer', 'server_compute_output', 'client_recv'
    ]] AS parts
    FROM records
)
SELECT file_id, row_no, {_parse_integer_sql("own['batch']", 15)} AS batch,
       {_parse_integer_sql("own['concurrency']", 15)} AS concurrency,
       CASE WHEN list_count(parts) = 8 THEN list_sum(parts)::BIGINT END AS avg_latency
FROM parted
"""

PEAK_THROUGHPUT = rf"""
WITH {_FIELD_CTES}, measured AS (
    SELECT *, coalesce(merged['device'], 'unknown') AS device,
           coalesce(merged['format'], 'unknown') AS format,
           coalesce(merged['dataset'], 'unknown') AS dataset,
           try_cast(merged['inferences/second'] AS DOUBLE) AS inferences_per_second
    FROM records WHERE regexp_full_match(merged['inferences/second'], '[0-9]+(\.[0-9]+)?')
)
SELECT result_type, device, format, dataset, count(*) OVER setup AS n_records, file_id, row_no,
       inferences_per_second, merged['batch'] AS batch, merged['concurrency'] AS concurrency,
       merged['p99_latency'] AS p99_latency
FROM measured WINDOW setup AS (PARTITION BY result_type, device, format, dataset)
QUALIFY row_number() OVER (setup ORDER BY inferences_per_second DESC, file_id, row_no) = 1
"""

_LOG_CTE = f"""
log AS (
    SELECT run_id, line_no, step_label, {_parse_integer_sql("step_label", 18)} AS step,
           try_cast(document AS MAP(VARCHAR, JSON)) AS entries
    FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS document FROM run_logs)
    WHERE json_type(document) = 'OBJECT'
)"""

RUN_LOG_METRICS = f"""
WITH {_LOG_CTE}
SELECT run_id, line_no, metric, step, {_parse_double_sql("value")} AS metric_value
FROM (SELECT *, unnest(map_keys(entries)) AS metric, unnest(map_values(entries)) AS value
      FROM log WHERE step IS NOT NULL OR step_label = '')
"""

BEST_CHECKPOINT = f"""
WITH {_LOG_CTE}, epochs AS (
    SELECT run_id, step, {_parse_double_sql("entries['val_loss']")} AS loss,
           row_number() OVER run - 1 AS epoch,
           loss < coalesce(min(loss) OVER earlier, 'inf') AS improves
    FROM log WHERE step IS NOT NULL AND map_contains(entries, 'val_loss')
    WINDOW run AS (PARTITION BY run_id ORDER BY line_no),
           earlier AS (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), waits AS (
    SELECT *, epoch - coalesce(max(epoch) FILTER (improves) OVER so_far, -1) AS waited
    FROM epochs WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
), tried AS (
    SELECT *, min(epoch) FILTER (waited = patience) OVER (PARTITION BY run_id, patience) AS stop
    FROM (SELECT *, unnest([2, 5, 1000]) AS patience FROM waits)
)
SELECT run_id, patience, max(epoch) FILTER (improves) AS best_epoch, min(loss) AS best_loss,
       arg_max(step, epoch) FILTER (improves) AS convergence_step, count(stop) > 0 AS stopped,
       max(epoch) AS last_epoch
FROM tried WHERE epoch <= coalesce(stop, epoch) GROUP BY run_id, patience
"""

COMPARE_RUN_SETTINGS = f"""
WITH {_LOG_CTE}, last_lines AS (
    FROM log QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, step_label)
), runs AS (
    SELECT run_id, s.entries['dataset'] ->> '$' AS dataset,
           {_parse_double_sql("s.entries['batch_size']")} AS size, {_parse_double_sql("s.entries['lr']")} AS lr,
           {_parse_double_sql("f.entries['sum']")} AS score
    FROM (FROM last_lines WHERE step_label = 'HPARAMS') AS s
    LEFT JOIN (FROM last_lines WHERE step_label = '') AS f USING (run_id)
    WHERE json_type(s.entries['dataset']) = 'VARCHAR'
)
SELECT dataset, size::BIGINT AS batch_size, lr, count(*) AS n_runs, count(score) AS n_scored,
       avg(score) AS mean_score, min(score) AS best_score,
       first(run_id ORDER BY score, run_id) FILTER (score IS NOT NULL) AS best_run_id
FROM runs WHERE size = floor(size) AND lr IS NOT NULL GROUP BY ALL
"""

THROUGHPUT_SUMMARY = """
WITH marked AS (
    SELECT *, isfinite(lap_seconds) AND lap_seconds > 0
              AND step_no NOT IN (min(step_no) OVER run, max(step_no) OVER run) AS included
    FROM (SELECT DISTINCT * FROM laps) WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, count(*) AS n_laps, count(*) FILTER (included) AS n_included,
       coalesce(sum(lap_seconds) FILTER (included), 0) AS total_seconds,
       sum(item_count) FILTER (included) / total_seconds AS items_per_second,
       total_seconds / nullif(n_included, 0) AS mean_latency
FROM marked GROUP BY run_id
"""

LATENCY_PERCENTILES = """
WITH runs AS (
    SELECT run_id, count(*) AS n_laps, list(lap_seconds ORDER BY lap_seconds) AS times
    FROM (SELECT DISTINCT * FROM laps)
    WHERE isfinite(lap_seconds) AND lap_seconds > 0 GROUP BY run_id
)
SELECT run_id, n_laps, times[n_laps * 90 // 100 + 1] AS p90, times[n_laps * 95 // 100 + 1] AS p95,
       times[n_laps * 99 // 100 + 1] AS p99
FROM runs
"""
