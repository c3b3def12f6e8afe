"""Dense integer encoding of series ids and categories.

A code table has ``column_name``, ``category``, ``code`` and ``n_categories``. It is kept as a
DataFrame because there can be as many categories as series. Each categorical column has its own
table, so small tables can be broadcast regardless of the size of the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.numeric import sum_columns, integer_divide
from panelwright.functions.text import to_category_string
from panelwright.operators.joins import lookup_join
from panelwright.operators.ordering import number_rows

UNKNOWN_TOKEN = "<UNK>"
CODE_COLUMNS = ["column_name", "category", "code", "n_categories"]


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and a string-valued ``category``."""
    structs = (
        F.struct(
            F.lit(name).alias("column_name"), to_category_string(name).alias("category")
        )
        for name in columns
    )
    array_type = "array<struct<column_name: string, category: string>>"
    return df.select(*keep, F.inline(F.array(*structs).cast(array_type)))


def assign_codes(
    categories: DataFrame, order_by: Sequence[str] = ("category",)
) -> DataFrame:
    """Number each column's distinct categories from 0, by default in code point order."""
    return number_rows(
        categories, ["column_name"], order_by, "code", total="n_categories"
    )


def fit_categories(
    splits: DataFrame, columns: Sequence[str], unknown_token: bool = False
) -> DataFrame:
    """Build the code table for ``columns`` from the rows of all splits."""
    unpivoted = unpivot_categories(splits, columns, keep=["split"])
    return build_code_table(
        unpivoted.withColumn("in_train", F.col("split") == "train"), unknown_token
    )


def build_code_table(unpivoted: DataFrame, unknown_token: bool = False) -> DataFrame:
    """Assign codes to unpivoted categories, with ``in_train`` marking those seen in training.

    With ``unknown_token``, all values absent from the train split are merged into ``<UNK>``.
    """
    categories = unpivoted.groupBy("column_name", "category").agg(
        F.max("in_train").alias("in_train")
    )
    if unknown_token:
        category = F.when(F.col("in_train"), F.col("category")).otherwise(UNKNOWN_TOKEN)
        grouped = categories.groupBy("column_name", category.alias("category"))
        categories = grouped.agg(F.max("in_train").alias("in_train"))
    return assign_codes(categories).select(*CODE_COLUMNS, "in_train")


def _get_column_codes(codes: DataFrame, column: str) -> DataFrame:
    return codes.filter(F.col("column_name") == column)


def _with_code(
    df: DataFrame, codes: DataFrame, column: str, output_col: str, salt_by: str
) -> DataFrame:
    """Write the code of ``column`` to ``output_col``, or null if the value has no code."""
    lookup = _get_column_codes(codes, column).select(
        F.col("category").alias("_category"), F.col("code").alias("_code")
    )
    keyed = df.withColumn("_category", to_category_string(column))
    joined = lookup_join(keyed, lookup, ["_category"], salt_by, "left")
    return joined.withColumn(output_col, F.col("_code")).drop("_category", "_code")


def encode_categories(
    df: DataFrame, codes: Mapping[str, DataFrame], columns: Sequence[str], salt_by: str
) -> DataFrame:
    """Replace the values of ``columns`` with their codes, or null if a value has no code."""
    for column in columns:
        df = _with_code(df, codes[column], column, column, salt_by)
    return df


def encode_with_unknown(
    df: DataFrame, codes: Mapping[str, DataFrame], columns: Sequence[str], salt_by: str
) -> DataFrame:
    """Encode ``columns``, using ``<UNK>`` for values unseen in train; ``n_unknown`` counts them."""
    train_codes = {column: codes[column].filter("in_train") for column in columns}
    encoded = encode_categories(df, train_codes, columns, salt_by)
    is_unknown_token = F.col("category") == UNKNOWN_TOKEN
    filled = {
        column: F.coalesce(
            column, codes[column].filter(is_unknown_token).select("code").scalar()
        )
        for column in columns
    }
    n_unknown = sum_columns(
        [F.lit(0), *(F.isnull(column).cast("int") for column in columns)]
    )
    return encoded.withColumns({**filled, "n_unknown": n_unknown})


def fit_ids(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Build the code table for the series keys, with an ``n_rows`` count for each value.

    A single key is encoded in lexicographic order, so 10 precedes 2. Each part of a composite key
    is encoded in the sort order of its native type. If given, ``weight`` is the number of rows that
    each input row represents.
    """
    series_counts = df.groupBy(*keys).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("n_rows")
    )
    unpivoted = unpivot_categories(series_counts, keys, keep=[*keys, "n_rows"])
    sort_keys = {
        f"_order_{key}": F.min(F.when(F.col("column_name") == key, F.col(key)))
        for key in (keys if len(keys) > 1 else [])
    }
    categories = unpivoted.groupBy("column_name", "category").agg(
        F.sum("n_rows").alias("n_rows"),
        *(expr.alias(name) for name, expr in sort_keys.items()),
    )
    return assign_codes(categories, [*sort_keys, "category"]).select(
        *CODE_COLUMNS, "n_rows"
    )


def _radix(codes: DataFrame, key: str) -> Column:
    return _get_column_codes(codes, key).agg(F.max("n_categories")).scalar()


def with_id(
    df: DataFrame, codes: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Add the integer ``id`` of each row's series, or null if the series has no code.

    The codes of a composite key form a mixed-radix number, with the first key least significant.
    """
    digit_cols = {key: f"_digit_{key}" for key in keys}
    for key, digit_col in digit_cols.items():
        df = _with_code(df, codes, key, digit_col, salt_by)
    series_id: Column = F.col(digit_cols[keys[-1]])
    for key in reversed(keys[:-1]):
        series_id = series_id * _radix(codes, key) + F.col(digit_cols[key])
    return df.withColumn("id", series_id).drop(*digit_cols.values())


def with_key_string(
    df: DataFrame, codes: DataFrame, keys: Sequence[str], output_col: str, salt_by: str
) -> DataFrame:
    """Decode ``id`` into its key values, joined by ``/``. This is the inverse of ``with_id``."""
    text_cols = [f"_text_{key}" for key in keys]
    quotient = F.col("id")
    for key, text_col in zip(keys, text_cols):
        digit = quotient if key == keys[-1] else quotient % _radix(codes, key)
        lookup = _get_column_codes(codes, key).select(
            F.col("code").alias("_code"), F.col("category").alias(text_col)
        )
        df = lookup_join(df.withColumn("_code", digit), lookup, ["_code"], salt_by)
        quotient = integer_divide(quotient, _radix(codes, key))
    return df.withColumn(output_col, F.concat_ws("/", *text_cols)).drop(
        "_code", *text_cols
    )
