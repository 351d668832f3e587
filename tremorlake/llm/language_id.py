"""Identify the language of web pages by combining four signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | URL)

The text model is naive Bayes over byte trigrams, trained on labelled documents. The other two
factors are estimated from the pages themselves, using each page's text-only prediction as a soft
vote. The URL prior is hierarchical: corpus, suffix, domain, then host. Each level uses
leave-one-out votes smoothed towards its parent level, so no page is counted twice or reinforces
its own prediction.
"""

from __future__ import annotations

import html
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tremorlake.llm.frames import nest_columns, unnest_columns
from tremorlake.llm.text import map_texts, null_to_empty, to_utf8
from tremorlake.operators.skew import join_skewed, key_bytes
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import register_pickle_by_value, create_small_dataframe

UNDETERMINED = "und"

# Together these limit the broadcast text model to 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

# Primary language of selected country-code TLDs. This is only a prior; page votes can override it.
SUFFIX_LANGUAGES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Prior confidence in a domain suffix and in a declared language, before observing any pages.
_SUFFIX_CONFIDENCE = 0.7
_DECLARATION_CONFIDENCE = 0.9

_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))"""
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    r"|(nav|footer)[\s>].{0,20000}?</\2\s*>|[^<>]*>)"
)
_SEPARATORS = (string.digits + string.punctuation).encode() + bytes(range(32))
_LETTERS_ONLY = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class TextModel:
    """The log probability of each hashed trigram (rows) in each of ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the trigram model on every ``text`` that has a ``lang`` label.

    If there are no labelled rows, the model's only language is ``UNDETERMINED``.
    """
    examples = docs.select(
        lower("lang").alias("lang"), to_utf8("text").alias("text")
    ).dropna()
    language_rows = examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(row.lang for row in language_rows)) or (UNDETERMINED,)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                np.add.at(
                    partition_counts[languages.index(lang)],
                    _hash_trigrams(text.as_py()),
                    1,
                )
        nonzero_idx = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "times": partition_counts.flat[nonzero_idx]}
        )

    register_pickle_by_value()
    partial_counts = examples.mapInArrow(count_trigrams, "cell long, times long")
    totals = partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    # Use one floor for all languages, or unseen trigrams would favour the one with the least text.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages, np.log(0.99 * frequencies + 0.01 / 2**_BUCKET_BITS).T.copy()
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    keep: Sequence[str] = ("page_id",),
    smoothing: float = 5.0,
) -> DataFrame:
    """Predict the language of each row of ``pages`` from its ``url`` and ``html``.

    The result has the ``keep`` columns, the most probable ``language``, its posterior as
    ``confidence``, and for comparison ``text_language``, ``declared_language`` and ``host``.
    ``smoothing`` is the weight of a level's parent, as a pseudocount of pages.

    Null, empty or unparseable signals are ignored, as is a declared language that is not in the
    model. A page with no usable signal is ``UNDETERMINED``, with confidence 0. Ties are broken
    alphabetically. Duplicate rows count as separate votes.
    """
    signals = save(_extract_language_signals(pages, model, keep))
    n_languages = len(model.languages)
    host_priors = _host_priors(signals.frame, model.languages, smoothing)
    joined = _join_lookup(
        signals.frame, signals.rows, host_priors, "host", 2 * n_languages
    ).join(
        broadcast(_declaration_likelihoods(signals.frame, model.languages, smoothing)),
        "declared",
        "left",
    )

    uniform = array_repeat(lit(1.0), n_languages)
    has_host = col("host") != ""
    has_text = array_max("votes") > 0
    prior = _smooth_leave_one_out("host_votes", "votes", "domain_prior", smoothing)
    factors = zip_with(
        when(has_host, prior).otherwise(col("domain_prior")),
        coalesce("declaration", uniform),
        _multiply,
    )
    text_factor = when(has_text, col("votes")).otherwise(uniform)
    scored = joined.withColumn(
        "posterior", _normalise(zip_with(factors, text_factor, _multiply))
    )

    def get_top_language(probs_col: str) -> Column:
        position = array_position(probs_col, array_max(probs_col)).cast("int")
        return element_at(lit(list(model.languages)), position)

    has_signal = has_text | has_host | isnotnull("declaration")
    return unnest_columns(
        scored,
        language=when(has_signal, get_top_language("posterior")).otherwise(
            UNDETERMINED
        ),
        confidence=when(has_signal, F.round(array_max("posterior"), 6)).otherwise(0.0),
        text_language=when(has_text, get_top_language("votes")),
        declared_language=col("declared"),
        host=when(has_host, col("host")),
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of each byte trigram whose middle byte belongs to a letter."""
    cleaned = (
        html.unescape(text.decode(errors="replace"))
        .lower()
        .encode()
        .translate(_LETTERS_ONLY)
    )
    data = np.frombuffer(b" " + cleaned + b" ", np.uint8).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != ord(" ")]
    return trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)


def _text_likelihoods(text: bytes, log_probabilities: np.ndarray) -> np.ndarray:
    """Return per-language likelihoods that sum to 1, or all zeros if the text has no letters."""
    buckets, counts = np.unique(_hash_trigrams(text), return_counts=True)
    # Each byte appears in three trigrams, but is only one observation.
    log_likelihoods = counts @ log_probabilities[buckets] / 3
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
    return likelihoods / likelihoods.sum() * (len(buckets) > 0)


def _extract_language_signals(
    pages: DataFrame, model: TextModel, keep: Sequence[str]
) -> DataFrame:
    """Extract each page's visible-text ``votes``, ``declared`` language and ``host``."""
    log_probs_bc = pages.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_text_likelihoods(text, log_probs_bc.value) for text in texts.to_pylist()]
        )

    declared = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    ]
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
    return nest_columns(
        pages,
        votes=map_texts(
            regexp_replace("html", _BOILERPLATE_PATTERN, " "),
            score_texts,
            "array<double>",
        ),
        declared=lower(coalesce(*declared)),
        host=regexp_extract(lower(null_to_empty("url")), host_pattern, 1),
    ).withColumn("row", struct(*[col("row")[name].alias(name) for name in keep]))


def _host_priors(
    signals: DataFrame, languages: Sequence[str], smoothing: float
) -> MaterializedResult:
    """Compute ``host_votes`` per ``host``, and a ``domain_prior`` from its domain's other hosts."""
    n_languages = len(languages)

    def sum_votes_by(
        df: DataFrame, level: str, **metrics: Column
    ) -> MaterializedResult:
        totals = df.groupBy(level).agg(
            _sum_votes("votes", n_languages).alias(f"{level}_votes")
        )
        return save(totals, key_bytes=key_bytes(level), **metrics)

    hosts = sum_votes_by(signals, "host", corpus=_sum_votes("host_votes", n_languages))
    parsed_hosts = hosts.frame.withColumns(
        {
            "votes": col("host_votes"),
            "domain": regexp_extract(
                "host", rf"(?:^|\.)((?:[^.]+\.)?{_DOMAIN_SUFFIX_PATTERN})", 1
            ),
            "suffix": regexp_extract("host", rf"(?:^|\.)({_DOMAIN_SUFFIX_PATTERN})", 1),
        }
    )
    joined = parsed_hosts
    for level in ("domain", "suffix"):
        joined = _join_lookup(
            joined, hosts.rows, sum_votes_by(parsed_hosts, level), level, n_languages
        )

    corpus_prior = np.array(hosts.metrics["corpus"]) + 1
    corpus_prior /= corpus_prior.sum()
    base_prior = lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(n_languages)):
        if language in SUFFIX_LANGUAGES:
            matches_tld = substring_index("suffix", ".", -1).isin(
                *SUFFIX_LANGUAGES[language]
            )
            tld_prior = (
                _SUFFIX_CONFIDENCE * one_hot + (1 - _SUFFIX_CONFIDENCE) * corpus_prior
            )
            base_prior = when(matches_tld, lit(tld_prior.tolist())).otherwise(
                base_prior
            )
    suffix_prior = _smooth_leave_one_out(
        "suffix_votes", "domain_votes", base_prior, smoothing
    )
    domain_prior = _smooth_leave_one_out(
        "domain_votes", "host_votes", suffix_prior, smoothing
    )
    priors = joined.select("host", "host_votes", domain_prior.alias("domain_prior"))
    return save(priors, key_bytes=key_bytes("host"))


def _declaration_likelihoods(
    signals: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Estimate P(declared | language), with one row per ``declared`` language."""
    n_languages = len(languages)
    counts = smoothing * (
        _DECLARATION_CONFIDENCE * np.eye(n_languages)
        + (1 - _DECLARATION_CONFIDENCE) / n_languages
    )
    supported = signals.filter(col("declared").isin(*languages))
    for declared, votes in (
        supported.groupBy("declared").agg(_sum_votes("votes", n_languages)).collect()
    ):
        counts[languages.index(declared)] += votes
    rows = list(zip(languages, (counts / counts.sum(axis=0)).tolist()))
    return create_small_dataframe(
        signals.sparkSession, rows, "declared string, declaration array<double>"
    )


def _join_lookup(
    df: DataFrame, n_rows: int, lookup: MaterializedResult, join_key: str, n_values: int
) -> DataFrame:
    """Join a lookup table with ``n_values`` numbers per key, allowing for key skew in ``df``."""
    lookup_bytes = lookup.metrics["key_bytes"] + lookup.rows * 8 * n_values
    return join_skewed(
        df, lookup.frame, [join_key], rows=n_rows, other_bytes=lookup_bytes
    )


def _sum_votes(votes_col: str, n_languages: int) -> Column:
    return array(
        *[coalesce(F.sum(col(votes_col)[i]), lit(0.0)) for i in range(n_languages)]
    )


def _smooth_leave_one_out(
    votes_col: str, own_votes_col: str, prior: Column | str, smoothing: float
) -> Column:
    """Return a level's leave-one-out vote distribution, smoothed towards the parent ``prior``."""
    other_votes = zip_with(
        votes_col, own_votes_col, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalise(
        zip_with(other_votes, prior, lambda vote, prob: vote + smoothing * prob)
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return zip_with(values, array_repeat(1 / total, size(values)), _multiply)

    # Bind the weights to a lambda argument so they are evaluated once, not once per reference.
    return transform(array(weights), divide_by_sum)[0]


def _multiply(one: Column, other: Column) -> Column:
    return one * other
