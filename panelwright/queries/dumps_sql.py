"""DuckDB reference SQL for the queries in ``dumps``."""

from panelwright.queries.inputs_sql import q_risk

_TENSOR_CTES = r"""
documents AS (
    SELECT dataset_id, backend, file_name, split_part(file_name, '-', 1) AS kind,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS batches
    FROM dump_files
    WHERE regexp_full_match(file_name, '(ids|inputs|labels|outputs)-[0-9]{12}\.json')
), batches AS (
    SELECT dataset_id, backend, kind, batch::MAP(VARCHAR, JSON) AS batch,
           row_number() OVER (PARTITION BY dataset_id, backend, kind ORDER BY file_name, place) - 1
               AS batch_no
    FROM (SELECT * EXCLUDE (batches), unnest(batches) AS batch,
                 generate_subscripts(batches, 1) AS place
          FROM documents)
), tensors AS (
    SELECT dataset_id, backend, kind, batch_no, tensor_name, tensor ->> 'dtype' AS dtype,
           (tensor -> 'shape')::BIGINT[] AS shape, (tensor -> 'content')::DOUBLE[] AS content,
           len(content) = list_product(shape) AS well_formed
    FROM (SELECT * EXCLUDE (batch), unnest(map_keys(batch)) AS tensor_name,
                 unnest(map_values(batch)) AS tensor
          FROM batches)
), items AS (
    SELECT dataset_id, backend, batch_no, kind, shape[1] AS n, unnest(range(n)) AS item_no,
           unnest([content[i * len(content) // n + 1 : (i + 1) * len(content) // n]
                       FOR i IN range(n)])
               AS item
    FROM (SELECT *, shape[1] AS n FROM tensors)
    WHERE well_formed AND (kind, tensor_name, shape[2:]) IN (
        ('ids', 'ids', [1]), ('inputs', 'target__6', [192, 1]),
        ('labels', 'target__0', [24, 3]), ('outputs', 'target__0', [24, 3])
    )
)"""

READ_DUMP = f"""
WITH {_TENSOR_CTES}, sized AS (SELECT *, [abs(x) FOR x IN content] AS sizes FROM tensors)
SELECT dataset_id, backend, kind, batch_no, tensor_name, dtype,
       array_to_string(shape, 'x') AS shape,
       len(content) AS n_values, well_formed, coalesce(list_sum(sizes), 0) AS abs_sum,
       CASE WHEN well_formed AND len(sizes) > 0
            THEN list_sum(sizes[-(len(sizes) // shape[1]):]) END AS last_item_abs_sum
FROM sized
"""

CHECK_DUMP_ALIGNMENT = f"""
WITH {_TENSOR_CTES}, marked AS (
    SELECT *, shape[1] > min(shape[1]) OVER (PARTITION BY dataset_id, backend, batch_no,
                                             kind) AS uneven
    FROM tensors
)
SELECT dataset_id, backend, batch_no, count(*) AS n_tensors, min(shape[1]) AS min_items,
       max(shape[1]) AS max_items, count(DISTINCT kind) FILTER (uneven) AS n_uneven_kinds,
       count(*) FILTER (NOT well_formed) AS n_malformed
FROM marked GROUP BY ALL HAVING min_items < max_items OR n_malformed > 0
"""

ALIGN_DUMPS = f"""
WITH {_TENSOR_CTES}
SELECT dataset_id, backend, batch_no, item_no,
       (max(item[1]) FILTER (kind = 'ids'))::BIGINT AS series_code,
       max(item[168]) FILTER (kind = 'inputs') AS last_input,
       max(item[1]) FILTER (kind = 'labels') AS first_label,
       max(item[2]) FILTER (kind = 'outputs') AS first_p50,
       max(item[71]) FILTER (kind = 'outputs') AS last_p50
FROM items GROUP BY ALL
"""

COMPARE_BACKENDS = f"""
WITH {_TENSOR_CTES}, outputs AS (FROM tensors WHERE kind = 'outputs' AND tensor_name = 'target__0'),
paired AS (
    SELECT dataset_id, CASE WHEN a.well_formed AND b.well_formed AND a.shape = b.shape
                            THEN [abs(x[2] - x[1])
                                      FOR x IN list_zip(a.content, b.content)] END AS gaps
    FROM (FROM outputs WHERE backend = 'local') AS a
    FULL JOIN (FROM outputs WHERE backend = 'served') AS b USING (dataset_id, batch_no)
)
SELECT dataset_id, count(*) AS n_batches, count(gaps) AS n_compared,
       coalesce(sum(len(gaps)), 0)::BIGINT AS n_values,
       coalesce(sum(len([gap FOR gap IN gaps IF gap > 0])), 0)::BIGINT AS n_different,
       max(list_max(gaps)) AS max_abs_diff,
       sum(list_sum(gaps)) / nullif(n_values, 0) AS mean_abs_diff
FROM paired GROUP BY dataset_id
"""

DUMP_METRICS = f"""
WITH {_TENSOR_CTES}, matched AS (
    SELECT dataset_id, backend, ids.item[1] AS series_code, labels.item AS actual,
           outputs.item AS forecast, unnest(range(0, 72, 3)) AS place
    FROM (FROM items WHERE kind = 'ids') AS ids
    JOIN (FROM items WHERE kind = 'labels') AS labels
        USING (dataset_id, backend, batch_no, n, item_no)
    JOIN (FROM items WHERE kind = 'outputs') AS outputs
        USING (dataset_id, backend, batch_no, n, item_no)
), points AS (
    SELECT dataset_id, backend, actual[place + 1] * target_scale + target_mean AS target,
           [x * target_scale + target_mean FOR x IN forecast[place + 1 : place + 3]] AS p
    FROM matched JOIN series_scalers USING (dataset_id, series_code)
)
SELECT dataset_id, backend, count(*) // 24 AS n_items, {q_risk("p[1]", 0.1)} AS test_p10,
       {q_risk("p[2]", 0.5)} AS test_p50, {q_risk("p[3]", 0.9)} AS test_p90
FROM points GROUP BY dataset_id, backend
"""
