"""DuckDB reference SQL for the queries in ``examples``."""

from panelwright.queries.inputs_sql import READINGS_CTES
from panelwright.queries.preprocessing_sql import PREPARED_READINGS_CTES

SERIES_STORE = f"""
WITH {READINGS_CTES}
SELECT split, meter_id, count(*) AS n_rows, list(hours_from_start ORDER BY pos) AS hours,
       list(load_kw ORDER BY pos) AS loads, list(tariff ORDER BY pos) AS tariffs
FROM splits WHERE n >= 192 GROUP BY ALL
"""

COUNT_EXAMPLES = f"""
WITH {READINGS_CTES}, series AS (SELECT split, n, unnest([1, 2, 24]) AS stride FROM splits WHERE pos = 0)
SELECT split, stride, count(*) AS n_series, count(*) FILTER (n < 192) AS n_short,
       sum(floor(greatest(n - 191, 0) / stride))::BIGINT AS n_examples,
       sum(ceil(greatest(n - 191, 0) / stride))::BIGINT AS n_with_last
FROM series GROUP BY ALL
"""

SLIDING_EXAMPLES = f"""
WITH {READINGS_CTES}
SELECT s.split, s.meter_id, e.pos // 24 AS example, e.hours_from_start AS first_hour,
       list([s.segment] ORDER BY s.pos) AS s_cat, list([s.capacity_kw] ORDER BY s.pos) AS s_cont,
       list([s.tariff] ORDER BY s.pos) AS k_cat,
       list([s.hour_of_day, s.day_of_week, s.hours_from_start]::DOUBLE[] ORDER BY s.pos) AS k_cont,
       list([s.meter_status] ORDER BY s.pos) AS o_cat,
       list([s.temperature] ORDER BY s.pos) AS o_cont,
       list([s.load_kw] ORDER BY s.pos) AS target
FROM splits e
JOIN splits s ON s.split = e.split AND s.meter_id = e.meter_id AND s.pos BETWEEN e.pos
    AND e.pos + 191
WHERE e.pos % 24 = 0 AND e.pos // 24 < floor((e.n - 191) / 24)
GROUP BY ALL
"""

HISTORY_AND_HORIZON = f"""
WITH {READINGS_CTES}
SELECT meter_id, pos AS example, segment, list(load_kw) OVER past AS past_loads,
       list(temperature) OVER past AS past_temperatures,
       list(hour_of_day) OVER ahead AS future_hours,
       list(tariff) OVER ahead AS future_tariffs, list(load_kw) OVER ahead AS labels
FROM splits WHERE split = 'test'
WINDOW past AS (PARTITION BY meter_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 167 FOLLOWING),
       ahead AS (PARTITION BY meter_id ORDER BY pos ROWS BETWEEN 168 FOLLOWING AND 191 FOLLOWING)
QUALIFY pos + 192 <= n
"""

EXAMPLE_INDEX = f"""
WITH {READINGS_CTES}
SELECT split, row_number() OVER (PARTITION BY split ORDER BY meter_id::VARCHAR, pos) - 1 AS item_no,
       meter_id, pos AS example, hours_from_start AS first_hour,
       (item_no % 8)::INT AS worker, item_no // 512 AS batch_no
FROM splits WHERE pos + 192 <= n
"""

CUSTOM_EXAMPLES = f"""
WITH {READINGS_CTES}
SELECT meter_id, hours_from_start AS origin_hour,
       list(load_kw) OVER (meter RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING) AS history,
       list(load_kw) OVER (meter RANGE BETWEEN CURRENT ROW AND 23 FOLLOWING) AS labels
FROM clean WHERE load_kw IS NOT NULL
WINDOW meter AS (PARTITION BY meter_id ORDER BY hours_from_start)
QUALIFY hour_of_day = 0 AND len(history) = 168 AND len(labels) = 24
"""

SERVING_INPUTS = f"""
WITH {PREPARED_READINGS_CTES}, steps AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY t) - 1 AS pos
    FROM prepared WHERE split = 'test'
), placed AS (
    SELECT *, pos - example + 1 AS place
    FROM (SELECT *, unnest(range(greatest(pos - 191, 0), pos + 1)) AS example FROM steps)
), sums AS (
    SELECT id, example, [
        sum(segment * place), 1, sum(tariff * place),
        sum(abs(hour_of_day) * (3 * place - 2) + abs(day_of_week) * (3 * place - 1)
            + abs(hours_from_start) * 3 * place),
        sum(meter_status * place), 1, sum(abs(coalesce(load_kw, 0)) * place), sum(id * place)
    ] AS checksums
    FROM placed GROUP BY id, example HAVING count(*) = 192
)
SELECT id, example,
       unnest(['s_cat__0', 's_cont__1', 'k_cat__2', 'k_cont__3',
               'o_cat__4', 'o_cont__5', 'target__6', 'id__7']) AS input_name,
       unnest(['192x1', '1', '192x1', '192x3', '192x1', '1', '192x1', '192x1']) AS shape,
       unnest(['int64', 'float64', 'int64', 'float32', 'int64', 'float64', 'float32', 'int64'])
           AS dtype,
       unnest(checksums) AS checksum
FROM sums
"""
