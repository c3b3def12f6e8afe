"""DuckDB reference SQL for the queries in ``preprocessing``."""

from panelwright.queries.inputs_sql import READINGS_CTES, price_panel_sql, scaler


def _scaler_aggs_sql(*columns: str) -> str:
    return ", ".join(scaler(column, f"{column}_") for column in columns)


def _zscores_sql(*columns: str) -> str:
    return ", ".join(f"({c} - {c}_mean) / {c}_scale AS {c}" for c in columns)


def _category_codes_sql(*columns: str) -> str:
    return ", ".join(
        f"dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1 AS {c}" for c in columns
    )


_PRICE_FEATURES = ("closing_price", "hour", "day_of_week", "hours_from_start")
_METER_FEATURES = ("load_kw", "hour_of_day", "day_of_week", "hours_from_start")
_CATEGORICAL_COLUMNS = ("segment", "tariff", "meter_status")

_PRICE_SPLIT_CTES = f"""
panel AS (SELECT *, dense_rank() OVER (ORDER BY symbol) - 1 AS id FROM {price_panel_sql()}),
splits AS (
    SELECT split, panel.* FROM panel
    JOIN (VALUES ('train', 0, 539), ('valid', 360, 700), ('test', 600, 720)) AS ranges(split, lo,
                                                                                       hi)
      ON days_from_start >= lo AND days_from_start < hi
)"""

PREPARE_PRICING_DATASET = f"""
WITH {_PRICE_SPLIT_CTES},
scalers AS (SELECT id, {_scaler_aggs_sql(*_PRICE_FEATURES)} FROM splits WHERE split = 'train' GROUP BY id)
SELECT split, id, hours_from_start AS t, dense_rank() OVER (ORDER BY id) - 1 AS categorical_id,
       days_from_start, {_zscores_sql(*_PRICE_FEATURES)}
FROM splits JOIN scalers USING (id)
"""

PREPARED_READINGS_CTES = f"""{READINGS_CTES},
ids AS (
    SELECT meter_id, row_number() OVER (ORDER BY meter_id::VARCHAR) - 1 AS id
    FROM clean GROUP BY meter_id
), scalers AS (
    SELECT meter_id, {_scaler_aggs_sql(*_METER_FEATURES)}
    FROM splits WHERE split = 'train' GROUP BY meter_id
), prepared AS (
    SELECT split, id, hours_from_start AS t, {_zscores_sql(*_METER_FEATURES)}, {_category_codes_sql(*_CATEGORICAL_COLUMNS)}
    FROM splits JOIN scalers USING (meter_id) JOIN ids USING (meter_id)
)"""

PREPROCESS_COMMON_FORMAT = f"WITH {PREPARED_READINGS_CTES} SELECT * FROM prepared"

TRANSFORM_WITH_SAVED_STATE = f"""
WITH {READINGS_CTES}, ids AS (
    SELECT meter_id, row_number() OVER (ORDER BY meter_id::VARCHAR) - 1 AS id
    FROM clean WHERE days_from_start < 30 GROUP BY meter_id
), scalers AS (
    SELECT meter_id, {_scaler_aggs_sql("load_kw")} FROM splits WHERE split = 'train' GROUP BY meter_id
), coded AS (
    SELECT coalesce(tariff, 'nan') AS tariff_text, coalesce(meter_status, 'nan') AS status_text,
           {_category_codes_sql("tariff", "meter_status")}
    FROM splits SEMI JOIN scalers USING (meter_id)
)
SELECT meter_id, hours_from_start, id, {_zscores_sql("load_kw")}, tariffs.tariff, statuses.meter_status
FROM clean JOIN scalers USING (meter_id) JOIN ids USING (meter_id)
LEFT JOIN (SELECT DISTINCT tariff_text, tariff FROM coded) AS tariffs
       ON tariff_text = coalesce(clean.tariff, 'nan')
LEFT JOIN (SELECT DISTINCT status_text, meter_status FROM coded) AS statuses
       ON status_text = coalesce(clean.meter_status, 'nan')
WHERE days_from_start >= 30
"""

ENCODE_IDS = f"""
WITH {READINGS_CTES}, ids AS (
    SELECT 'keep' AS strategy, coalesce(site_code, 'nan') AS id_text FROM clean
    UNION ALL SELECT 'drop', site_code FROM clean WHERE site_code IS NOT NULL
)
SELECT strategy, id_text, row_number() OVER (PARTITION BY strategy ORDER BY id_text) - 1 AS id,
       count(*) AS n_rows
FROM ids GROUP BY strategy, id_text
"""

COMBINE_IDS = f"""
WITH {READINGS_CTES}
SELECT meter_id, hours_from_start, site_code, channel_no,
       dense_rank() OVER (ORDER BY site_code) - 1
           + (dense_rank() OVER (ORDER BY channel_no) - 1) * count(DISTINCT site_code) OVER () AS id
FROM clean WHERE site_code IS NOT NULL AND channel_no IS NOT NULL
"""

RELATIVE_SPLIT_CTES = f"""{READINGS_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY hours_from_start) - 1 AS pos,
           count(*) FILTER (days_from_start < 20) OVER (PARTITION BY meter_id) AS m
    FROM clean
), relative_splits AS (
    SELECT 'train' AS split, * FROM numbered WHERE pos < m
    UNION ALL SELECT 'valid', * FROM numbered WHERE pos >= m - 168 AND pos < m + 24
    UNION ALL SELECT 'test', * FROM numbered WHERE pos >= m - 144 AND pos < m + 48
)"""

SPLIT_RELATIVE = f"""
WITH {RELATIVE_SPLIT_CTES} SELECT split, meter_id, hours_from_start, pos FROM relative_splits
"""

SPLIT_LABEL_OVERLAP = f"""
WITH {_PRICE_SPLIT_CTES}, members AS (
    SELECT symbol, date, split,
           count(*) OVER series >= 192
               AND row_number() OVER (series ORDER BY date) > 168 AS is_label
    FROM splits WINDOW series AS (PARTITION BY symbol, split)
), hours AS (
    SELECT symbol, list(split) AS holds, list(split) FILTER (is_label) AS labels,
           count(split) AS uses
    FROM panel LEFT JOIN members USING (symbol, date) GROUP BY symbol, date
)
SELECT symbol, count(*) FILTER (list_contains(holds, 'train')) AS n_train,
       count(*) FILTER (list_contains(holds, 'valid')) AS n_valid,
       count(*) FILTER (list_contains(holds, 'test')) AS n_test,
       count(*) FILTER (uses = 0) AS n_unused,
       count(*) FILTER (list_has_all(labels, ['train', 'valid'])) AS leaked_valid,
       count(*) FILTER (list_has_all(labels, ['valid', 'test'])) AS leaked_test
FROM hours GROUP BY symbol
"""

FIT_SCALERS_PER_SERIES = f"""
WITH {READINGS_CTES}, cells AS (
    SELECT meter_id,
           unnest(['load_kw', 'capacity_kw', 'hour_of_day', 'day_of_week', 'hours_from_start'])
               AS column_name,
           unnest([load_kw, capacity_kw, hour_of_day, day_of_week, hours_from_start]) AS x
    FROM splits WHERE split = 'train'
)
SELECT meter_id, column_name, count(x) AS n_values, {scaler("x")} FROM cells GROUP BY ALL
"""

SCALE_GLOBAL = f"""
WITH {READINGS_CTES}, scalers AS (
    SELECT {_scaler_aggs_sql("load_kw", "capacity_kw", "hour_of_day")} FROM splits WHERE split = 'train'
)
SELECT split, meter_id, hours_from_start, {_zscores_sql("load_kw", "capacity_kw", "hour_of_day")}
FROM (SELECT *, unnest(fitted) FROM (SELECT *, (SELECT scalers FROM scalers) AS fitted FROM splits))
"""

SCALE_WITH_SENTINEL = f"""
WITH {READINGS_CTES}, imputed AS (
    SELECT meter_id, nullif(temperature, -999) AS observed,
           CASE WHEN temperature IS DISTINCT FROM -999 THEN temperature
                WHEN min(observed) OVER meter < max(observed) OVER meter
                    THEN avg(observed) OVER meter
                ELSE coalesce(min(observed) OVER meter, -999) END AS x
    FROM splits WHERE split = 'train' WINDOW meter AS (PARTITION BY meter_id)
), scalers AS (SELECT meter_id, {scaler("x")} FROM imputed GROUP BY meter_id)
SELECT split, meter_id, hours_from_start, mean, scale,
       temperature IS NOT DISTINCT FROM -999 AS is_missing,
       CASE WHEN is_missing THEN 0 ELSE (temperature - mean) / scale END AS z
FROM splits JOIN scalers USING (meter_id)
"""

FIT_VOCABULARY = f"""
WITH {READINGS_CTES}, cells AS (
    SELECT unnest(['segment', 'tariff', 'meter_status', 'hour_of_day']) AS column_name,
           unnest([segment, tariff, meter_status, hour_of_day::VARCHAR]) AS text
    FROM splits WHERE meter_id IN (SELECT meter_id FROM splits WHERE split = 'train')
)
SELECT column_name, category,
       row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
       count(*) OVER (PARTITION BY column_name) AS n_categories
FROM (SELECT DISTINCT column_name, coalesce(text, 'nan') AS category FROM cells)
"""

_SEEN_IN_TRAIN = ", ".join(
    f"CASE WHEN bool_or(split = 'train') OVER (PARTITION BY coalesce({c}, 'nan')) "
    f"THEN coalesce({c}, 'nan') END AS {c}"
    for c in _CATEGORICAL_COLUMNS
)

ENCODE_UNKNOWN_CATEGORIES = f"""
WITH {READINGS_CTES}, seen AS (SELECT split, meter_id, hours_from_start, {_SEEN_IN_TRAIN} FROM splits)
SELECT split, meter_id, hours_from_start,
       dense_rank() OVER (ORDER BY coalesce(segment, '<UNK>')) - 1 AS segment,
       dense_rank() OVER (ORDER BY coalesce(tariff, '<UNK>')) - 1 AS tariff,
       dense_rank() OVER (ORDER BY coalesce(meter_status, '<UNK>')) - 1 AS meter_status,
       (3 - list_count([segment, tariff, meter_status]))::INT AS n_unknown
FROM seen
"""
