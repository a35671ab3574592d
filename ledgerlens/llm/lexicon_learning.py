"""Learn a toxicity lexicon, in any language, from labelled documents.

1. Count every word and stem, with and without accents, in toxic and clean documents. Terms that
   occur mostly in toxic documents, at a statistically significant rate, become candidates. A few
   harmless words sharing a stem do not disqualify it; they become exceptions.
2. Match all candidates against the same documents and drop any that is redundant with a single
   better candidate. This removes the harmless words of a heavily duplicated toxic text. Each
   remaining term is weighted by the fraction of its documents that are toxic.
3. Score the documents and set the midpoint to minimize misclassifications.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_batches
from ledgerlens.llm.documents import utf8_bytes
from ledgerlens.llm.folding import fold
from ledgerlens.llm.scratch import materialize
from ledgerlens.llm.toxicity import Lexicon, LexiconMatcher
from ledgerlens.operators.staging import release

STEM_LENGTHS = range(4, 9)
MIN_DOCUMENTS = 3

# A stem with more harmless words than this gets no exceptions, so they all lower its precision.
MAX_EXCEPTIONS_PER_STEM = 8

# Log-likelihood penalty per exception, in nats, so excluding words cannot create a spurious stem.
_EXCEPTION_COST = 2

# Strength of the prior weight, as a pseudo-count of labelled documents.
_PRIOR_DOCUMENTS = 2
_PRIOR_WEIGHT = 0.5

# A term can make another redundant unless its precision is lower by at least this margin.
_PRECISION_MARGIN = 0.05


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    min_precision: float = 0.75,
    max_labelled_rows: int = 20_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels and labels without a document are ignored. An id with conflicting labels is treated
    as toxic. If an id has several texts, the last in byte order is used. Without usable labels,
    ``base_lexicon`` is returned unchanged.

    Args:
        min_precision: Minimum fraction of a new term's occurrences that are in toxic documents.
        max_labelled_rows: Maximum number of labelled documents to train on, sampled by id hash.
            All broadcast or collected data comes from these documents.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels_df = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled_rows
    )
    sample = documents.select("doc_id", utf8_bytes().alias("data")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample = sample.groupBy("doc_id", "toxic").agg(F.max("data").alias("data"))
    sample = materialize(sample.select("data", "toxic").distinct(), "labelled")

    candidates = _find_candidate_terms(sample, min_precision)
    priors = {**dict.fromkeys(candidates, _PRIOR_WEIGHT), **base_lexicon.weights}
    match_terms = partial(
        _match_terms_batch,
        matcher=LexiconMatcher(_extend_lexicon(base_lexicon, priors, candidates)),
    )
    matched_df = map_batches(
        sample, match_terms, "toxic boolean, terms array<int>"
    ).filter("size(terms) > 0")
    lexicon = _extend_lexicon(
        base_lexicon,
        _weights(base_lexicon, priors, _iter_term_occurrences(matched_df)),
        candidates,
    )

    compute_density = partial(_compute_density_batch, matcher=LexiconMatcher(lexicon))
    densities_df = map_batches(
        sample, compute_density, "toxic boolean, density double"
    ).filter("density > 0")
    midpoint = _find_best_density_threshold(densities_df.collect())
    release(sample)
    return replace(lexicon, midpoint=midpoint or base_lexicon.midpoint)


def _extend_lexicon(
    base_lexicon: Lexicon,
    weights: Mapping[str, float],
    exceptions: Mapping[str, list[str]],
) -> Lexicon:
    """Copy ``base_lexicon``, replacing its weights and adding the exceptions for those terms."""
    new_exceptions = sorted(
        {word for term in weights for word in exceptions.get(term, ())}
    )
    return replace(
        base_lexicon,
        weights=weights,
        exceptions=(*base_lexicon.exceptions, *new_exceptions),
    )


def _find_candidate_terms(
    sample: DataFrame, min_precision: float
) -> dict[str, list[str]]:
    """Return the terms that predict toxicity, with their exceptions, most significant first."""
    word_counts_df = map_batches(
        sample, _count_words_batch, "word string, plain string, toxic long, total long"
    )
    word_counts_df = materialize(
        word_counts_df.groupBy("word", "plain").agg(*_sum_count_columns()),
        "word-counts",
    )
    word_terms_df = word_counts_df.select(
        "*",
        F.explode(_expand_word_to_terms()).alias("term"),
        F.expr(f"total - toxic >= greatest({MIN_DOCUMENTS}, toxic + 1) as is_harmless"),
    )
    term_counts_df = materialize(_count_terms(word_terms_df), "term-counts")
    n_toxic, n_total = word_counts_df.agg(*_sum_count_columns()).first()

    candidates: dict[str, list[str]] = {}
    if n_toxic and n_toxic < n_total:
        significant_df = _select_significant_terms(
            term_counts_df, n_toxic / n_total, min_precision
        )
        candidates = {row.term: [] for row in significant_df.select("term").collect()}
        stems_df = significant_df.filter("exceptions > 0")
        exceptions_df = word_terms_df.filter("is_harmless").join(
            stems_df, "term", "left_semi"
        )
        for term, word in exceptions_df.select("term", "word").collect():
            candidates[term].append(word)
    release(word_counts_df, term_counts_df)
    return candidates


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "total")]


def _expand_word_to_terms() -> Column:
    """Return a word and its stems. Unaccented stems are counted under the ``plain`` spelling."""
    stems = (
        F.expr(
            f"if(length(word) < {size} or left(word, {size}) = left(plain, {size}),"
            f" null, left(word, {size}) || '*')"
        )
        for size in STEM_LENGTHS
    )
    return F.array("word", *stems)


def _count_terms(word_terms_df: DataFrame) -> DataFrame:
    """Count each term's ``exceptions`` and its remaining ``toxic`` and ``total`` occurrences."""
    totals_df = (
        word_terms_df.filter("term is not null")
        .groupBy("term")
        .agg(
            *_sum_count_columns(),
            F.count_if("is_harmless").alias("harmless"),
            F.expr("sum(if(is_harmless, toxic, 0)) as harmless_toxic"),
            F.expr("sum(if(is_harmless, total, 0)) as harmless_total"),
        )
    )
    allows_exceptions = f"int(harmless <= {MAX_EXCEPTIONS_PER_STEM})"
    return totals_df.filter(F.col("total") >= MIN_DOCUMENTS).selectExpr(
        "term",
        f"{allows_exceptions} * harmless as exceptions",
        f"toxic - {allows_exceptions} * harmless_toxic as toxic",
        f"total - {allows_exceptions} * harmless_total as total",
    )


def _select_significant_terms(
    term_counts_df: DataFrame, base_rate: float, min_precision: float
) -> DataFrame:
    """Return high-precision terms significant after multiple-testing correction, best first."""
    # Log-likelihood ratio against the null hypothesis that the term is toxic at the base rate.
    precision = F.try_divide("toxic", "total")
    log_likelihood_ratio = (
        F.col("toxic") * F.log(precision / base_rate)
        + F.coalesce(
            F.expr("total - toxic") * F.log((1 - precision) / (1 - base_rate)), F.lit(0)
        )
        - F.col("exceptions") * _EXCEPTION_COST
    )
    is_precise = precision >= max(min_precision, base_rate)
    significant_df = term_counts_df.filter(
        is_precise & (log_likelihood_ratio > math.log(term_counts_df.count() or 1) + 2)
    )
    return significant_df.orderBy(
        log_likelihood_ratio.desc(), F.length("term").desc(), "term"
    )


def _count_words_batch(sample: pa.RecordBatch) -> list:
    """Compute each word's toxic and total document frequency.

    An accented word is counted twice: once without accents, and once with accents alongside its
    ``plain`` spelling.
    """
    texts = [data.decode(errors="replace") for data in sample["data"].to_pylist()]
    plain, accented = (
        pc.split_pattern(pa.array(fold(texts, keep_accents), pa.string()), " ")
        for keep_accents in (False, True)
    )
    text_indices = pc.list_parent_indices(plain)
    words = pa.table(
        {"text": text_indices, "word": accented.flatten(), "plain": plain.flatten()}
    )
    spellings = [
        pa.table({"text": text_indices, "word": words["plain"]}).filter(
            pc.field("word") != ""
        ),
        words.filter(pc.field("word") != pc.field("plain")),
    ]
    words = pa.concat_tables(spellings, promote_options="default")
    words = words.group_by(words.column_names, use_threads=False).aggregate([])
    words = words.append_column(
        "toxic", sample["toxic"].take(words["text"].combine_chunks())
    )
    counts = words.group_by(["word", "plain"], use_threads=False)
    counts = counts.aggregate([("toxic", "sum"), ("toxic", "count")])
    return [
        counts[name].combine_chunks()
        for name in ("word", "plain", "toxic_sum", "toxic_count")
    ]


def _match_terms_batch(sample: pa.RecordBatch, matcher: LexiconMatcher) -> list:
    hits = matcher.hits(sample["data"], overlapping=True)
    return [sample["toxic"], [sorted(set(terms)) for _, terms in hits]]


def _compute_density_batch(sample: pa.RecordBatch, matcher: LexiconMatcher) -> list:
    return [sample["toxic"], matcher.densities(sample["data"])]


def _iter_term_occurrences(
    matched_df: DataFrame,
) -> Iterator[tuple[int, list[int], int]]:
    """Yield (term index, toxic text ids, clean text count) for each matched term, in order.

    Rows are fetched one partition at a time, since a heavily duplicated text repeats thousands of
    terms.
    """
    numbered_df = materialize(
        matched_df.withColumn("text", F.monotonically_increasing_id()), "matched"
    )
    occurrences_df = numbered_df.select(
        "text", "toxic", F.explode("terms").alias("term")
    )
    by_term_df = occurrences_df.groupBy("term").agg(
        F.expr("collect_list(if(toxic, text, null))"), F.expr("count_if(not toxic)")
    )
    yield from by_term_df.orderBy("term").toLocalIterator(prefetchPartitions=True)
    release(numbered_df)


def _weights(
    base_lexicon: Lexicon,
    priors: Mapping[str, float],
    occurrences: Iterable[tuple[int, list[int], int]],
) -> dict[str, float]:
    """Compute term weights greedily, best term first, dropping redundant candidates."""
    terms = list(priors)
    weights = dict(base_lexicon.weights)
    selected_by_text: dict[int, list[str]] = defaultdict(list)
    for term_index, toxic_text_ids, n_clean in occurrences:
        term, n_toxic = terms[term_index], len(toxic_text_ids)
        weight = (n_toxic + priors[term] * _PRIOR_DOCUMENTS) / (
            n_toxic + n_clean + _PRIOR_DOCUMENTS
        )
        cooccurrences = Counter(
            other for text_id in toxic_text_ids for other in selected_by_text[text_id]
        )
        overlaps = (
            n
            for other, n in cooccurrences.items()
            if weights[other] > weight - _PRECISION_MARGIN
        )
        marginal_support = n_toxic - max(overlaps, default=0)
        if (
            marginal_support >= max(MIN_DOCUMENTS, n_clean)
            or term in base_lexicon.weights
        ):
            weights[term] = weight
            for text_id in toxic_text_ids:
                selected_by_text[text_id].append(term)
    return {term: weights[term] for term in priors if term in weights}


def _find_best_density_threshold(
    examples: Iterable[tuple[bool, float]],
) -> float | None:
    """Return the threshold with the fewest errors, as the geometric mean of adjacent densities."""
    net_toxic_counts: Counter[float] = Counter()
    for is_toxic, density in examples:
        net_toxic_counts[density] += 1 if is_toxic else -1
    if not net_toxic_counts:
        return None
    densities = sorted(net_toxic_counts)
    extra_errors = np.cumsum([0, *(net_toxic_counts[value] for value in densities)])
    edges = [densities[0] / 16, *densities, densities[-1] * 4]
    best_index = int(extra_errors.argmin())
    return math.sqrt(edges[best_index] * edges[best_index + 1])
