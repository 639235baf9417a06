"""Quality filtering with weak supervision: labelling rules vote, and a label model aggregates the votes.

Documents are processed entirely with built-in SQL functions, without shuffling texts or words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from wardsight.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from wardsight.runtime import checkpoint_df, collect_small

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

UNUSABLE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
"""SQL condition for documents that are too short or too repetitive to keep, regardless of their votes."""


class LabellingRule(NamedTuple):
    """SQL conditions on the output columns of ``measure_texts``. The rule abstains if neither condition is true."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    LabellingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabellingRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    LabellingRule(
        "capitals",
        bad="n_capitals > 0.3 * n_letters",
        good="n_capitals BETWEEN 1 AND 0.1 * n_letters",
    ),
    LabellingRule("exclamations", bad="n_exclamations > 0.1 * n_words"),
    LabellingRule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabellingRule(
        "repeated_phrases",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words < 0.2 * n_words",
    ),
    LabellingRule(
        "vocabulary", bad="n_words >= 50 AND n_distinct_words < 3 * sqrt(n_words)"
    ),
    LabellingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    LabellingRule(
        "sentences",
        bad="n_sentence_lines < 0.2 * n_lines",
        good="n_sentence_lines > 0.7 * n_lines",
    ),
)


class QualityScores(NamedTuple):
    """The scored documents and the fitted label model, whose ``accuracies`` are in rule order."""

    documents: DataFrame
    model: LabelModel


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityScores:
    """Score each document by the probability that it is good, instead of requiring it to pass every rule.

    Rule accuracies are estimated from vote agreement across the corpus. The output has one row per input row, with
    the columns of ``measure_texts`` plus ``votes`` (per rule: 1 good, -1 bad, 0 abstain), ``quality`` (the posterior
    probability), ``base_failed`` (see ``UNUSABLE_CONDITION``) and ``kept`` (true if ``base_failed`` is false and
    ``quality`` is at least ``min_probability``).

    Null and empty texts have no words and fail the base filter; long texts are not truncated. Ids may be null or
    duplicated, and every duplicate row contributes votes. Other columns are ignored. Empty input returns no rows.
    """
    votes = array(
        *(
            when(expr(r.bad), BAD).when(expr(r.good), GOOD).otherwise(ABSTAIN)
            for r in rules
        )
    )
    votes_df = checkpoint_df(measure_texts(docs, id_col, text_col)).withColumn(
        "votes", votes
    )
    pattern_counts = sorted(
        collect_small(votes_df.groupBy("votes").count(), "patterns of votes")
    )
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )
    scored_df = votes_df.withColumns(
        {
            "quality": model.probability_good(col("votes")),
            "base_failed": expr(UNUSABLE_CONDITION),
        }
    )
    passes_filter = ~col("base_failed") & (col("quality") >= min_probability)
    return QualityScores(scored_df.withColumn("kept", passes_filter), model)


def measure_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and statistics for each full text. Words are split on ASCII whitespace, lines on line feeds.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters in ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a word
    trigram that occurs more than once. ``n_sentence_lines`` counts lines with sentence-ending punctuation.
    """
    text = coalesce(col(text_col), lit(""))
    # Use a separate projection for each step so that arrays shared by several metrics are computed only once.
    features_df = docs.select(
        col(id_col).alias("doc_id"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, "[a-z ]+", "").alias("rare"),
    )
    trigrams_sql = "transform(sequence(0, size(words) - 3), i -> concat_ws(' ', words[i], words[i + 1], words[i + 2], i))"
    sorted_trigrams = when(size("words") > 3, sort_array(expr(trigrams_sql)))
    features_df = features_df.withColumns(
        {"windows": sorted_trigrams, "word_chars": length(concat_ws("", "words"))}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": regexp_count("rare", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": when(col("windows").isNull(), 0).otherwise(
            _count_repeated_words(col("windows"))
        ),
        "n_distinct_words": size(array_distinct("words")),
        "n_letters": col("word_chars") - regexp_count("rare", lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count("rare", lit(r"\p{Lu}")),
        "n_exclamations": regexp_count("rare", lit("!")),
        "n_lines": size("lines"),
        "n_sentence_lines": size(
            F.filter(
                "lines",
                lambda line: line.substr(-4, 4).rlike(r"[^!?][.!?。]\p{P}?\s*$"),
            )
        ),
    }
    return features_df.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each element holds three words followed by their start position. The array is sorted, so duplicates are adjacent.
    """

    def get_trigram(index: Column) -> Column:
        return substring_index(trigrams[index], " ", 3)

    def get_positions(index: Column) -> Column:
        start = substring_index(trigrams[index], " ", -1).cast("int")
        return sequence(start, start + 2)

    duplicate_indices = F.filter(
        sequence(lit(1), size(trigrams) - 1),
        lambda index: get_trigram(index) == get_trigram(index - 1),
    )
    positions = transform(
        duplicate_indices,
        lambda index: concat(get_positions(index - 1), get_positions(index)),
    )
    return size(array_distinct(flatten(positions)))
