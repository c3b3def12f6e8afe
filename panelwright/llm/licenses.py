"""Detect each file's licence from its own notice or the nearest ancestor licence file.

Candidate notice passages are matched to templates by cosine similarity of sparse TF-IDF vectors,
computed as a join on terms. IDF comes from the licence templates rather than the corpus, so a
file's result does not depend on which other files are scanned.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import evaluate_once
from panelwright.llm.frames import skew_safe_join
from panelwright.llm.license_templates import LICENSE_TEMPLATES
from panelwright.session import repartition_for_parsing, materialize, spread

UNKNOWN_LICENSE = "NOASSERTION"
PROPRIETARY_LICENSE = "LicenseRef-Proprietary"
# Limits the size of the template index that is broadcast to every task.
MAX_TEMPLATE_CHARACTERS = 8 * 2**20

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser|lib))?$"
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|copyright|rights reserved|public domain|redistribut|cc0"
)
_COMMENT_MARKER_PATTERN = r"(?:#+|//+|\*+|--+|;+)"
_COMMENT_BLOCK_PATTERN = rf"(?m)(?:^[ \t]*+{_COMMENT_MARKER_PATTERN}.*+\R?)++|(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z))"
# Stripped before matching: holders vary between copies, and many licences share the disclaimer.
_COPYRIGHT_HOLDER_PATTERN = r"(?m)^[^\w\n]*copyright +(?:\(c\)|©|\d).*?(?=all rights reserved|licen[sc]ed |released |$)"
_DISCLAIMER_PATTERN = r"(?s)\bth(?:is|e)\W+software\W+is\W+provided\b.*"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    Returns ``doc_id``, ``repo`` and ``path`` plus ``license``, its cosine ``similarity``, its
    ``origin`` (``own`` or ``inherited``) and, if inherited, the ``license_directory``. The four new
    columns are null for a file with no notice and no licence file in its directory or any ancestor
    directory of the same repository.

    The full text is searched for notices, regardless of length. If several match, the one with the
    highest dot product with its template wins, any licence takes precedence over a plain "all
    rights reserved" notice, and ties are broken by licence name. Different licences in one
    directory are combined with ``AND``. A licence file that matches no template yields
    ``NOASSERTION`` and overrides licences in ancestor directories.

    Null or empty text has no notice. A file with a null repo or path belongs to no directory. Each
    input row produces one output row, including duplicates and rows with a null id. Empty input
    returns an empty result. Extra columns are ignored, regardless of name.
    """
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    file_name = F.coalesce(F.try_element_at(path_parts, F.lit(-1)), F.lit(""))
    is_license_file = file_name.rlike(_LICENSE_FILE_PATTERN)
    parsed = repartition_for_parsing(
        files.select("doc_id", "repo", "path", "text")
    ).select(
        "doc_id",
        "repo",
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        evaluate_once(_extract_license_passages(F.col("text"), is_license_file)).alias(
            "passages"
        ),
    )
    parsed = materialize(parsed.withColumn("notice", F.xxhash64("passages")))

    notices = (
        parsed.filter(F.size("passages") > 0).select("notice", "passages").distinct()
    )
    matches = materialize(_find_best_matches(notices, templates, threshold))
    file_licenses = materialize(
        skew_safe_join(parsed.drop("passages"), matches, ["notice"], "path", "left")
    )
    with_nearest = skew_safe_join(
        file_licenses,
        materialize(_find_nearest_license_dirs(file_licenses)),
        ["repo", "directory"],
        "path",
        "left",
    )
    has_own_license = F.col("license").isNotNull() | F.col("is_license_file")
    is_inherited = ~has_own_license & F.col("nearest").isNotNull()
    return with_nearest.select(
        "doc_id",
        "repo",
        "path",
        F.when(has_own_license, F.coalesce("license", F.lit(UNKNOWN_LICENSE)))
        .otherwise(F.col("nearest.license"))
        .alias("license"),
        F.when(has_own_license, F.col("similarity"))
        .otherwise(F.col("nearest.similarity"))
        .alias("similarity"),
        F.when(has_own_license, "own").when(is_inherited, "inherited").alias("origin"),
        F.when(is_inherited, F.array_join("nearest.ancestor", "/")).alias(
            "license_directory"
        ),
    )


def _extract_license_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the lines, comment blocks and comment paragraphs that contain licence keywords.

    A licence file is treated as a single comment block.
    """
    blocks = F.when(is_license_file, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0)
    )
    blank_line_pattern = rf"\n[ \t]*+{_COMMENT_MARKER_PATTERN}?[ \t\r]*+\n"
    paragraphs = F.flatten(
        F.transform(blocks, lambda block: F.split(block, blank_line_pattern))
    )
    candidates = F.concat(blocks, paragraphs, F.split(text, "\n"))
    return F.when(
        text.rlike(_LICENSE_KEYWORD_PATTERN),
        F.array_distinct(
            F.filter(candidates, lambda x: x.rlike(_LICENSE_KEYWORD_PATTERN))
        ),
    )


def _term_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the log-scaled frequency ``tf`` of each unigram and bigram ``term`` per ``text``."""
    text = F.lower("text")
    for pattern, replacement in [
        (_COPYRIGHT_HOLDER_PATTERN, ""),
        (_DISCLAIMER_PATTERN, ""),
        ("licence", "license"),
        (r"(?<=\d)\.0\b|v(?=\d)", " "),
    ]:
        text = F.regexp_replace(text, pattern, replacement)
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    bigrams = F.transform(
        "words", lambda word, i: F.concat(F.get("words", i - 1), F.lit(" "), word)
    )
    return (
        df.select(*keys, evaluate_once(words).alias("words"))
        .select(
            *keys, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _idf(licenses_with_term: Column, num_licenses: int) -> Column:
    return 1 + F.log((1 + num_licenses) / (1 + licenses_with_term))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of the templates with columns ``term``, ``idf`` and ``postings``.

    Postings hold L2-normalised TF-IDF weights. Each licence's SPDX tag is added as a template.
    """
    template_rows = [
        {"license": name, "template": template_id, "text": text}
        for name, texts in templates.items()
        for template_id, text in enumerate([f"SPDX-License-Identifier: {name}", *texts])
    ]
    if (
        not 0
        < sum(len(row["text"]) for row in template_rows)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Templates must have from 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    keys = ["license", "template"]
    terms = _term_frequencies(
        spark.createDataFrame(pa.Table.from_pylist(template_rows)), keys
    )
    idf = _idf(
        F.size(F.collect_set("license").over(Window.partitionBy("term"))),
        len(templates),
    )
    tf_idf = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(*keys)))
    weighted = terms.withColumn("idf", idf).withColumn("weight", tf_idf / norm)
    postings = F.collect_list(F.struct(*keys, "weight")).alias("postings")
    return weighted.groupBy("term", "idf").agg(postings)


def _find_best_matches(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` per ``notice`` matching a template."""
    keys = ["notice", "passage"]
    passages = notices.select(
        "notice", F.posexplode("passages").alias("passage", "text")
    )
    template_index = F.broadcast(_build_template_index(notices.sparkSession, templates))
    tf_idf = F.col("tf") * F.coalesce("idf", _idf(F.lit(0), len(templates)))
    norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(*keys)))
    candidates = (
        _term_frequencies(spread(passages, "notice"), keys)
        .join(template_index, "term", "left")
        .withColumn("length", norm)
        .select(*keys, "length", tf_idf.alias("value"), F.inline("postings"))
        .groupBy(*keys, "length", "license", "template")
        .agg(F.round(F.sum(F.col("value") * F.col("weight")), 9).alias("agreement"))
        .withColumn("similarity", F.round(F.col("agreement") / F.col("length"), 6))
        .filter(F.col("similarity") >= threshold)
    )
    is_proprietary = F.col("license") == PROPRIETARY_LICENSE
    sort_key = F.struct(is_proprietary, -F.col("agreement"), "license", "similarity")
    best_matches = candidates.groupBy("notice").agg(F.min(sort_key).alias("best"))
    return best_matches.select("notice", "best.license", "best.similarity")


def _find_nearest_license_dirs(files: DataFrame) -> DataFrame:
    """Find each directory's ``nearest`` ancestor with a licence file, including itself."""
    license_expression = F.nullif(
        F.array_join(F.array_sort(F.collect_set("license")), " AND "), F.lit("")
    )
    license_dirs = materialize(
        files.filter("is_license_file")
        .groupBy("repo", F.col("directory").alias("ancestor"))
        .agg(
            F.coalesce(license_expression, F.lit(UNKNOWN_LICENSE)).alias("license"),
            F.min("similarity").alias("similarity"),
        )
    )
    directories = materialize(files.select("repo", "directory").dropna().distinct())
    ancestors = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("directory")))
    ).withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    return (
        skew_safe_join(ancestors, license_dirs, ["repo", "ancestor"], "directory")
        .groupBy("repo", "directory")
        .agg(
            F.max_by(F.struct("license", "similarity", "ancestor"), "depth").alias(
                "nearest"
            )
        )
    )
