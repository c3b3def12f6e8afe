"""Bayesian language identification that combines the text likelihood with document metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes on hashed byte trigrams. The other two terms are estimated from the
input corpus by summing the text-only posteriors ("votes"): the reliability of declared languages,
and a per-host prior that is smoothed towards its domain, its top-level domain (TLD) and the whole
corpus. The text likelihood dominates for long texts, while short texts rely more on the metadata.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.arrays import to_bytes_and_offsets
from panelwright.llm.frames import skew_safe_join
from panelwright.llm.hashed_models import count_features, sum_weights
from panelwright.session import materialize

UNDETERMINED_LANGUAGE = "und"

# Country-code TLDs, keyed by the predominant language of their sites.
LANGUAGE_TLDS = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_PSEUDO_COUNT = 0.05
# Each byte appears in three trigrams, so the summed log-likelihood counts it three times.
_NGRAM_OVERLAP = 3
# Prior probabilities that the declared language and the TLD's language are correct.
_DECLARED_LANGUAGE_WEIGHT = 0.9
_TLD_PRIOR_WEIGHT = 0.6

_SPACE = ord(" ")
_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([\w-]+)"""
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)


class TextModel(NamedTuple):
    """Log probabilities of every trigram bucket for each of ``languages``.

    The first language is ``UNDETERMINED_LANGUAGE``, which has a uniform distribution over buckets.
    It scores highest for texts that match none of the other languages.
    """

    languages: list[str]
    log_probabilities: np.ndarray


def fit_text_model(labeled_df: DataFrame) -> TextModel:
    """Fit the model from trigram counts of ``text`` per ``lang``, ignoring rows missing either."""
    label = F.nullif(
        _parse_language_code(F.col("lang")), F.lit(UNDETERMINED_LANGUAGE)
    ).alias("label")
    counts = count_features(
        labeled_df.select(label, "text"), letter_trigrams, 2**_BUCKET_BITS
    )
    smoothed = np.vstack([np.zeros(2**_BUCKET_BITS), *counts.values()]) + _PSEUDO_COUNT
    return TextModel(
        [UNDETERMINED_LANGUAGE, *counts],
        np.log(smoothed / smoothed.sum(1, keepdims=True)),
    )


def extract_document_signals(documents: DataFrame) -> DataFrame:
    """Prepare plain documents for identification, with no declared language and source as host."""
    null_string = F.lit(None).cast("string")
    return documents.select(
        "doc_id", "text", null_string.alias("declared"), F.col("source").alias("host")
    )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract the visible text, HTML ``lang`` attribute and URL host of each web page."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        F.regexp_extract(
            "url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        ).alias("host"),
    )


def identify_languages(
    records: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.65,
    prior_strength: float = 10.0,
    language_tlds: Mapping[str, Sequence[str]] = LANGUAGE_TLDS,
) -> DataFrame:
    """Identify the language of each record from its ``text``, ``declared`` and ``host`` columns.

    Returns the ``keys`` columns, the most probable ``language`` and its ``confidence``, the
    text-only prediction ``text_language``, and ``accepted``, which is true for a known language
    with at least ``min_confidence``. Each level of the hierarchical prior weights its parent as
    ``prior_strength`` pseudo-observations. A record is excluded from its own prior (leave-one-out).

    Texts are never truncated. Null, empty and letter-free texts get ``UNDETERMINED_LANGUAGE`` with
    confidence 0. Null or unknown declared languages are ignored, and records without a host share
    one prior. Ties are broken by the model's language order. Every input row produces an output
    row, including duplicates and rows with null keys. Empty input returns an empty result. Extra
    columns are ignored regardless of name.
    """
    languages = model.languages
    host = F.lower(F.coalesce(F.regexp_replace("host", r"\.$", ""), F.lit("")))
    declared = _parse_language_code(F.col("declared"))
    signals = records.select(
        F.struct(*keys).alias("keys"),
        "text",
        F.when(declared.isin(languages[1:]), declared).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
    )
    scored_df = sum_weights(
        signals, letter_trigrams, model.log_probabilities / _NGRAM_OVERLAP
    )
    relative_likelihoods = F.transform(
        "sums", lambda score: F.exp(score - F.col("best"))
    )
    scored_df = scored_df.withColumn("best", F.array_max("sums")).withColumn(
        "sums", relative_likelihoods
    )
    has_letters = F.col("n_features") > 0
    vote = F.when(has_letters, _normalize(F.col("sums"))).otherwise(
        F.lit([0.0] * len(languages))
    )
    votes = materialize(scored_df.withColumn("vote", vote).drop("sums", "best"))

    votes_by_declared = dict(
        votes.groupBy("declared").agg(_elementwise_sum("vote", languages)).collect()
    )
    corpus_votes = np.sum(
        [np.ones(len(languages)), *votes_by_declared.values()], axis=0
    )
    prior_df = skew_safe_join(
        votes, _aggregate_host_votes(votes, languages), ["host"], "keys"
    )
    prior_df = prior_df.withColumn(
        "prior", _tld_prior(corpus_votes / corpus_votes.sum(), languages, language_tlds)
    )
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        other_votes = F.zip_with(
            level,
            "vote",
            lambda total, own_vote: F.greatest(total - own_vote, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            other_votes,
            "prior",
            lambda observed, parent: observed + prior_strength * parent,
        )
        prior_df = prior_df.withColumn("prior", smoothed).withColumn(
            "prior", _normalize(F.col("prior"))
        )

    declared_likelihood = _declaration_likelihood(
        votes_by_declared, languages, prior_strength
    )
    joint = _elementwise_product(
        _elementwise_product(F.col("vote"), declared_likelihood), F.col("prior")
    )
    confidence = F.when(has_letters, F.array_max(_normalize(F.col("joint")))).otherwise(
        0.0
    )
    predictions = prior_df.withColumn("joint", joint).select(
        "keys",
        _most_probable_language(F.col("joint"), languages).alias("language"),
        confidence.alias("confidence"),
        _most_probable_language(F.col("vote"), languages).alias("text_language"),
    )
    is_accepted = (F.col("language") != UNDETERMINED_LANGUAGE) & (
        F.col("confidence") >= min_confidence
    )
    # Materialize so predicate pushdown cannot inline the chain of priors into a caller's filter.
    result_df = materialize(predictions)
    return result_df.select(
        "keys.*", *result_df.columns[1:], is_accepted.alias("accepted")
    )


def letter_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercase trigram centered on each letter byte; return buckets and text offsets.

    Non-letters and text boundaries are treated as spaces.
    """
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTER_TABLE), np.uint8)
    padded = np.insert(letters, offsets, _SPACE).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    letter_indices = np.flatnonzero(padded[1:-1] != _SPACE)
    buckets = trigrams[letter_indices] * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), np.searchsorted(
        letter_indices, offsets + np.arange(len(offsets))
    )


def _parse_language_code(tag: Column) -> Column:
    """Return the lowercase primary language subtag (``de`` for ``DE-at``), or null if absent."""
    return F.nullif(F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]+)", 1)), F.lit(""))


def _elementwise_sum(column_name: str, languages: Sequence[str]) -> Column:
    return F.array(*(F.sum(F.col(column_name)[i]) for i in range(len(languages))))


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _normalize(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(weights, lambda weight: F.try_divide(weight, total))

    return F.reduce(
        weights, F.lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )


def _most_probable_language(weights: Column, languages: list[str]) -> Column:
    return F.lit(languages)[
        (F.array_position(weights, F.array_max(weights)) - 1).cast("int")
    ]


def _aggregate_host_votes(votes: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and TLD levels."""

    def sum_votes(df: DataFrame, vote_column: str, *group_columns: str) -> DataFrame:
        total = _elementwise_sum(vote_column, languages).alias(
            f"{group_columns[-1]}_votes"
        )
        return materialize(df.groupBy(*group_columns).agg(total))

    hosts = sum_votes(votes, "vote", "suffix", "domain", "host")
    domains = sum_votes(hosts, "host_votes", "suffix", "domain")
    domains = skew_safe_join(
        domains, sum_votes(domains, "domain_votes", "suffix"), ["suffix"], "domain"
    )
    hosts = skew_safe_join(hosts, materialize(domains), ["suffix", "domain"], "host")
    return materialize(hosts.drop("suffix", "domain"))


def _tld_prior(
    corpus_prior: np.ndarray,
    languages: Sequence[str],
    language_tlds: Mapping[str, Sequence[str]],
) -> Column:
    """Return the corpus language distribution, weighted towards the TLD's language if known."""
    tld_priors = (1 - _TLD_PRIOR_WEIGHT) * corpus_prior + _TLD_PRIOR_WEIGHT * np.eye(
        len(languages)
    )
    cases = [
        F.when(F.col("suffix").isin(*language_tlds[language]), F.lit(prior.tolist()))
        for language, prior in zip(languages, tld_priors)
        if language in language_tlds
    ]
    return F.coalesce(*cases, F.lit(corpus_prior.tolist()))


def _declaration_likelihood(
    votes_by_declared: Mapping[str | None, Sequence[float]],
    languages: Sequence[str],
    prior_strength: float,
) -> Column:
    """Return P(declared | language) for each language, given the record's declared language."""
    known_languages = languages[1:]
    observed = np.array(
        [
            votes_by_declared.get(language, np.zeros(len(languages)))
            for language in known_languages
        ]
    )
    one_hot = np.eye(len(languages))[1:]
    expected = _DECLARED_LANGUAGE_WEIGHT * one_hot + (
        1 - _DECLARED_LANGUAGE_WEIGHT
    ) / len(languages)
    counts = observed.reshape(expected.shape) + prior_strength * expected
    cases = [
        F.when(F.col("declared") == language, F.lit(likelihood.tolist()))
        for language, likelihood in zip(known_languages, counts / counts.sum(axis=0))
    ]
    return F.coalesce(*cases, F.lit([1.0] * len(languages)))
