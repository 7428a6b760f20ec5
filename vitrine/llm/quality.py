"""Assess document quality by distance from per-language reference distributions. Uses only built-in Spark functions.

Each document has two histograms: character classes, and common words (with one bucket for all other words).
The first detects all-caps text, symbol noise and numeric tables; the second detects menus and keyword lists.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitrine.llm.frames import (
    column,
    null_safe_join_key,
    let,
    sanitize_text,
    with_struct_fields,
)
from vitrine.operators.joins import lookup_join
from vitrine.session import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"

# A document that doesn't match its own language may be mislabelled, so it is also compared against this many of
# the largest languages, provided they have enough documents for a reliable reference.
ALTERNATIVE_LANGUAGES = 16
MIN_ALTERNATIVE_DOCUMENTS = 10

# Prose is mostly lowercase letters and spaces, which form the first character class along with letters from
# caseless scripts. The other classes follow, and any character outside all of them counts as a symbol.
_PROSE_CHAR_CLASS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_OTHER_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"\s\p{Z}",
    r".,;:!?'\"()\p{Pd}\p{Pi}\p{Pf}¿¡。、，",
)
_CHAR_CLASS_COUNT = len(_OTHER_CHAR_CLASSES) + 2

# Java regexes use a lookup table for individually listed Latin-1 characters, much faster than a range or category.
_LATIN_PROSE_CHARS = " " + "".join(
    letter for letter in map(chr, range(256)) if letter.islower()
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Each histogram has a Jensen-Shannon distance between 0 and 1, and ``max_distance`` limits the Euclidean norm of the
    two. Short documents have more sampling noise, so the threshold is relaxed as documents get shorter, and no
    distances are computed below ``min_words``.

    ``common_words`` is the number of function words per language, each of at most ``common_word_length`` characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.26
    common_words: int = 16
    common_word_length: int = 4


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, replacing existing columns with the same names.

    * ``n_words``, ``word_chars``: number of words delimited by ASCII whitespace, and their total code points
    * ``n_symbols``: number of characters matching `SYMBOL_PATTERN`
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: number of words covered by a repeated trigram
    * ``base_failed``: whether the document has too few words or too many repeated words
    * ``char_distance``, ``word_distance``: distances to the first matching reference, or else the first one evaluated
    * ``kept``: whether the document passes the base rules and matches a reference

    ``references`` is the output of `build_language_references`, built from ``docs`` by default. If the base rules fail
    or there is no reference, the distances are null and only the base rules apply. A null or empty text has no words,
    and long texts are not truncated. A null language forms its own group. Rows are evaluated independently, so
    duplicates are preserved. The distance threshold is inclusive. Empty input returns no rows.
    """
    if references is None:
        references = build_language_references(docs, rules, text_col, lang_col)
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        sanitize_text(text_col).alias("text"),
        null_safe_join_key(column(lang_col)).alias("key"),
    )
    keyed_references = references.select(
        null_safe_join_key(F.col("lang")).alias("key"), "reference"
    )
    features = _with_base_counts(
        _with_char_shares(_with_words(lookup_join(keyed_docs, keyed_references, "key")))
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    fit = F.when(
        ~base_failed & (n_words > 0),
        _evaluate_reference_fit(_alternative_references(references), rules),
    )
    scored_docs = features.withColumn(
        "own_counts", _common_word_counts(F.col("reference"), rules)
    ).withColumn("fit", fit)
    passed = ~base_failed & F.coalesce("fit.fits", F.lit(True))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = (
        base_failed.alias("base_failed"),
        "fit.char_distance",
        "fit.word_distance",
        passed.alias("kept"),
    )
    assessed_docs = with_struct_fields(
        scored_docs.select(
            "document", F.struct(*count_cols, *result_cols).alias("added")
        ),
        F.col("added"),
    )
    added_cols = assessed_docs.schema["added"].dataType.names
    passthrough_cols = (
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return assessed_docs.select(*passthrough_cols, *added_cols)


def build_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Build ``reference`` histograms for each ``lang`` from its ``documents`` with at least ``min_words`` words.

    References must be robust even if a third of the documents are duplicated low-quality text. Character class
    shares therefore use the median across documents, and common words are ranked by document frequency.
    """
    texts = docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    # The regex stops as soon as it reaches the minimum word count, which is much cheaper than splitting the text.
    eligible_texts = texts.where(
        F.col("text").rlike(rf"\A(?:\s*+\S++){{{max(rules.min_words, 1)}}}")
    )

    # Rounding shares to thousandths lowers their cardinality, keeping the exact median's aggregation state small.
    medians = F.array(
        *(
            F.median(F.rint(F.col("char_shares")[i] * 1000))
            for i in range(_CHAR_CLASS_COUNT)
        )
    )
    by_language = _with_char_shares(eligible_texts).groupBy("lang")
    char_stats = by_language.agg(
        F.count("*").alias("documents"), medians.alias("medians")
    )

    word_stats = _find_common_words(eligible_texts, rules).withColumnRenamed(
        "lang", "of_lang"
    )
    reference = F.struct(
        _normalize_counts(F.col("medians")).alias("char_shares"),
        "common_words",
        "word_shares",
    )
    joined = char_stats.join(word_stats, F.col("lang").eqNullSafe(F.col("of_lang")))
    return materialize(joined.select("lang", "documents", reference.alias("reference")))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def compute_divergence(p: Column, q: Column) -> Column:
        terms = (
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )
        return sum(terms) / 2

    return F.sqrt(
        F.greatest(_array_sum(F.zip_with(left, right, compute_divergence)), F.lit(0.0))
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words`` and ``word_chars``."""
    # Splitting on a single character avoids a regex match for every word.
    split_texts = texts.withColumn(
        "parts", F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " ")
    )
    tokenized_texts = split_texts.selectExpr(
        "* EXCEPT (parts)",
        "array_remove(parts, '') AS words",
        "length(text) - size(parts) + 1L AS word_chars",
    )
    return tokenized_texts.withColumn("n_words", F.size("words").cast("long"))


def _with_char_shares(texts: DataFrame) -> DataFrame:
    """Add ``char_shares`` and ``rest``, the non-prose characters, which are cheaper to scan than the full text."""
    non_prose = F.regexp_replace(
        F.regexp_replace("text", f"[{_LATIN_PROSE_CHARS}]+", ""),
        f"[{_PROSE_CHAR_CLASS}]+",
        "",
    )
    strip_patterns = [
        *(f"[^{chars}]+" for chars in _OTHER_CHAR_CLASSES),
        f"[{''.join(_OTHER_CHAR_CLASSES)}]+",
    ]
    counts = [
        F.length("text") - F.length("rest"),
        *(
            F.length(F.regexp_replace("rest", pattern, ""))
            for pattern in strip_patterns
        ),
    ]
    return texts.withColumn("rest", non_prose).withColumn(
        "char_shares", _normalize_counts(F.array(*counts))
    )


def _with_base_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and per-word ``hashes``."""
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    counts = {
        "n_symbols": F.length("rest")
        - F.length(F.regexp_replace("rest", f"{SYMBOL_PATTERN}+", "")),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(F.col("suspects")),
    }
    hashed = texts.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    return _with_repeat_candidates(hashed).withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )


def _with_repeat_candidates(hashed: DataFrame) -> DataFrame:
    """Add ``suspects``: the start positions of all repeated word trigrams, plus a few false positives.

    Each trigram is packed into a long with its hash in the high bits and its position in the low bits, so sorting
    makes identical trigrams adjacent. Non-nullable integers sort much faster than strings.
    """
    trigram_hash = (
        "coalesce(hash ^ (hashes[place + 1] << 16) ^ (hashes[place + 2] << 32), 0)"
    )
    start_hashes = "slice(hashes, 1, greatest(size(hashes) - 2, 0))"
    trigrams = f"sort_array(transform({start_hashes}, (hash, place) -> ({trigram_hash} & {2**63 - 2**32}) | place))"
    match_indices = f"filter(sequence(1, size(runs) - 1), rank -> runs[rank] - runs[rank - 1] < {2**31})"
    pairs = f"flatten(transform({match_indices}, rank -> slice(runs, rank, 2)))"
    candidates = f"IF(size(runs) > 1, transform(array_distinct({pairs}), run -> INT(run % {2**32})), array())"
    return hashed.withColumn("runs", F.expr(trigrams)).withColumn(
        "suspects", F.expr(candidates)
    )


def _count_repeated_words(candidates: Column) -> Column:
    """Count words covered by repeated trigrams. Candidates are sorted as strings so that duplicates are adjacent."""

    def format_entry(pos: Column) -> Column:
        return F.concat_ws(
            " ",
            *(F.col("words")[pos + offset] for offset in range(3)),
            pos.cast("string"),
        )

    def count_covered_words(entries: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            prev_trigram, next_trigram = (
                F.substring_index(F.get(entries, index + offset), " ", 3)
                for offset in (-1, 1)
            )
            return F.substring_index(entry, " ", 3).isin(prev_trigram, next_trigram)

        starts = F.transform(
            F.filter(entries, is_repeated),
            lambda entry: F.substring_index(entry, " ", -1).cast("int"),
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
                )
            )
        )

    return let(F.sort_array(F.transform(candidates, format_entry)), count_covered_words)


def _common_word_counts(reference: Column, rules: QualityRules) -> Column:
    """Count occurrences of each of a reference's common words. Uses codegen when evaluated outside a lambda."""
    common_words = reference["common_words"]
    filtered_hashes = (
        F.array_remove("hashes", F.xxhash64(F.get(common_words, i)))
        for i in range(rules.common_words)
    )
    return F.slice(
        F.array(*(F.col("n_words") - F.size(hashes) for hashes in filtered_hashes)),
        1,
        F.size(common_words),
    )


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Find ``common_words`` and ``word_shares`` per language, counting term and document frequency in one pass."""
    # Longer words match outside the capture group, so they yield an empty string.
    words = F.regexp_extract_all(
        "text", F.lit(rf"(\S{{1,{rules.common_word_length}}}+)(?:\s++|\z)|\S++\s*+")
    )
    # List each document's short words (for term frequency), followed by the distinct ones (for document frequency).
    word_lists = (
        texts.select("lang", words.alias("words"))
        .selectExpr(
            "lang", "size(words) AS n_words", "array_remove(words, '') AS short"
        )
        .selectExpr(
            "lang",
            "n_words",
            "size(short) AS n_short",
            "concat(short, array_distinct(short)) AS listed",
        )
    )
    counts = materialize(
        word_lists.selectExpr(
            "* EXCEPT (listed)", "posexplode_outer(listed) AS (place, word)"
        )
        .groupBy("lang", "word")
        .agg(
            F.expr("count_if(place < n_short) AS occurrences"),
            F.expr("count_if(place >= n_short) AS users"),
            F.expr("sum(IF(place > 0, 0, n_words)) AS total"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(
            F.desc("users"), F.desc("occurrences"), "word"
        )
    )
    top_words = (
        counts.where("users > 0")
        .drop("total")
        .withColumn("rank", rank)
        .where(F.col("rank") <= rules.common_words)
    )
    word_stats = (
        top_words.unionByName(counts.select("lang", "total"), allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, word, occurrences)) FILTER (WHERE rank IS NOT NULL)) AS top"
            ),
            F.sum("total").alias("n_words"),
        )
    )
    shares = _word_shares(F.col("top.occurrences"))
    return word_stats.select(
        "lang", F.col("top.word").alias("common_words"), shares.alias("word_shares")
    )


def _alternative_references(references: DataFrame) -> Column:
    """Collect the references of the languages with the most documents into a constant array."""
    eligible_references = references.where(
        F.col("documents") >= MIN_ALTERNATIVE_DOCUMENTS
    )
    top_languages = (
        eligible_references.orderBy(F.desc("documents"), "lang")
        .limit(ALTERNATIVE_LANGUAGES)
        .collect()
    )
    references_json = json.dumps([row.reference.asDict() for row in top_languages])
    return F.from_json(
        F.lit(references_json), ArrayType(references.schema["reference"].dataType)
    )


def _evaluate_reference_fit(alternatives: Column, rules: QualityRules) -> Column:
    """Return whether the document ``fits`` its own reference or, failing that, an alternative, with both distances."""
    # Expected squared distance for a sample of this many words drawn from the reference distribution itself.
    sampling_noise = rules.common_words / (8 * math.log(2)) / F.col("n_words")
    threshold = F.sqrt(rules.max_distance**2 + 2 * sampling_noise)

    def apply_threshold(distances: Column) -> Column:
        char_distance = distances[0]
        word_distance = distances[1]
        fits = F.hypot(char_distance, word_distance) <= threshold
        return F.struct(
            fits.alias("fits"),
            char_distance.alias("char_distance"),
            word_distance.alias("word_distance"),
        )

    def compute_char_distance(reference: Column) -> Column:
        return jensen_shannon_distance(F.col("char_shares"), reference["char_shares"])

    def compute_fit(reference: Column, word_counts: Column) -> Column:
        word_distance = jensen_shannon_distance(
            _word_shares(word_counts), reference["word_shares"]
        )
        return let(
            F.array(compute_char_distance(reference), word_distance), apply_threshold
        )

    def try_alternative(acc: Column, alternative: Column) -> Column:
        def select_fit(candidate: Column) -> Column:
            return F.when(acc.isNull() | candidate["fits"], candidate).otherwise(acc)

        # Counting words is expensive, so skip it when the character distance alone exceeds the threshold.
        should_evaluate = acc.isNull() | (
            ~acc["fits"] & (compute_char_distance(alternative) <= threshold)
        )
        alternative_fit = compute_fit(
            alternative, _common_word_counts(alternative, rules)
        )
        return F.when(should_evaluate, let(alternative_fit, select_fit)).otherwise(acc)

    initial_fit = F.when(
        F.isnotnull("reference"), compute_fit(F.col("reference"), F.col("own_counts"))
    )
    return F.aggregate(alternatives, initial_fit, try_alternative)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    def normalize(values: Column) -> Column:
        return let(
            F.greatest(_array_sum(values), F.lit(1.0)),
            lambda total: F.transform(values, lambda count: count / total),
        )

    return let(counts, normalize)


def _word_shares(counts: Column) -> Column:
    """Return each common word's share of ``n_words``, followed by the combined share of all other words."""
    return let(
        counts,
        lambda values: _normalize_counts(
            F.concat(values, F.array(F.col("n_words") - _array_sum(values)))
        ),
    )
