"""License detection using an exact set-similarity join between text blocks and templates.

Texts are split into overlapping blocks of words. A block matches a template if it contains a given
fraction of the template's distinct words, in any order, so a notice is detected even if it was
rewrapped, commented or lightly edited. Words are sorted by ascending corpus frequency. A block is
then compared with a template only if

- it contains one of the template's rarest words, as every match must (prefix filter),
- it has enough words to reach the minimum overlap (length filter), and
- enough words remain on both sides after their first shared word (positional filter).

These filters produce no false negatives; see Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection" (2008). Only DataFrame operations are used, and no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from digzone.operators.lineage import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. A ``verbatim`` template must match as an exact phrase."""

    label: str
    text: str
    verbatim: bool = False

    def __post_init__(self) -> None:
        if not self.words:
            raise ValueError(f"The template for {self.label} has no words")

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.translate(LOWER_CASE))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template],
    containment: float = 0.8,
    stride: int = 32,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``licenses`` detected in its ``text``.

    A block starts every ``stride`` words and is two strides long. The stride is raised to at least
    the longest template's length, so every occurrence is fully contained in some block. A block
    matches if it contains at least the fraction ``containment`` of a template's distinct words, or
    the exact phrase of a verbatim template. ``licenses`` has one entry per matching template, in
    the order of ``templates``:

    - ``template`` and ``label``: its index in that list and its label;
    - ``score``: the highest fraction of its words found in one block;
    - ``places``: the number of occurrences if it is verbatim, otherwise of matching blocks;
    - ``first_word`` and ``last_word``: the 0-based start offsets of the first and last match.

    Null or empty texts have no words or licenses, and long texts are not truncated. Every input
    row produces one output row, including duplicates and rows with a null id. Frequency ties are
    broken lexicographically, which does not affect the result. Other columns are ignored,
    regardless of name, and empty input returns an empty result.
    """
    if not templates or not 0 < containment <= 1:
        raise ValueError(
            "A scan needs a template, and a containment above 0 and at most 1"
        )
    stride = max(stride, *(len(template.words) for template in templates))
    vocabulary = sorted({word for template in templates for word in template.words})
    blocks = materialize(_blocks(docs, vocabulary, stride))

    order = _sort_by_frequency(blocks, vocabulary)
    prefixes = _build_template_prefixes(
        docs.sparkSession, templates, order, containment
    )
    matches = (
        _verify_candidates(candidate_pairs(blocks, prefixes, order), stride)
        .groupBy("row", "template", "label")
        .agg(
            F.max("score").alias("score"),
            F.sum(size("starts")).alias("places"),
            F.min(array_min("starts")).alias("first_word"),
            F.max(array_max("starts")).alias("last_word"),
        )
    )
    entries = matches.select("row", struct(*matches.columns[1:]).alias("entry"))
    return (
        blocks.filter("block = 0")
        .select("row", "doc_id", "n_words")
        .unionByName(entries, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            sort_array(collect_list("entry")).alias("licenses"),
        )
        .drop("row")
    )


def candidate_pairs(
    blocks: DataFrame, prefixes: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return unique block-template pairs that pass the prefix, length and positional filters."""
    ranks = transform("tokens", lambda token: array_position(lit(list(order)), token))
    ordered = blocks.withColumn("held", sort_array(array_remove(ranks, 0)))
    tokens = ordered.select(
        "row",
        "block",
        "words",
        "held",
        posexplode_outer("held").alias("held_before", "token"),
    )
    # Safe to broadcast: at most one row per template word, and the templates are already in memory.
    return (
        tokens.join(broadcast(prefixes), "token")
        .filter("size(held) >= needed")
        .filter(
            "least(size(held) - held_before, size(wanted) - wanted_before) >= needed"
        )
        .filter(
            "NOT arrays_overlap(slice(held, 1, held_before), slice(wanted, 1, wanted_before))"
        )
    )


def _blocks(docs: DataFrame, vocabulary: Sequence[str], stride: int) -> DataFrame:
    """Split each text into blocks, keeping the first and any with in-vocabulary ``tokens``.

    ``words`` is the block with out-of-vocabulary words blanked out, which preserves positions.
    """
    lowercase_vocab = sorted({word.lower() for word in vocabulary})

    def normalize_word(word: Column) -> Column:
        lowercased = translate(word, ascii_uppercase, ascii_lowercase)
        return when(lower(word).isin(lowercase_vocab), lowercased).otherwise("")

    def build_block(start: Column) -> Column:
        return array_join(F.slice("known", start, 2 * stride), " ")

    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    tokenized = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        transform(words, normalize_word).alias("known"),
    )
    starts = sequence(lit(1), greatest(size("known"), lit(1)), lit(stride))
    return (
        tokenized.select(
            "row",
            "doc_id",
            size("known").cast("bigint").alias("n_words"),
            posexplode(transform(starts, build_block)).alias("block", "words"),
        )
        .filter("block = 0 OR trim(words) != ''")
        .withColumn(
            "tokens", array_distinct(regexp_extract_all("words", lit("[^ ]+"), 0))
        )
    )


def _sort_by_frequency(blocks: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort the vocabulary by the number of blocks containing each word, rarest first."""
    tokens = blocks.select(explode("tokens").alias("token"))
    counts = tokens.groupBy("token").count().filter(col("token").isin(list(vocabulary)))
    frequency = dict(counts.collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _build_template_prefixes(
    spark: SparkSession,
    templates: Sequence[Template],
    order: Sequence[str],
    containment: float,
) -> DataFrame:
    """Return one row per template prefix ``token``. Tokens are 1-based indices into ``order``."""
    rank = {word: position for position, word in enumerate(order, 1)}
    rows = []
    for index, template in enumerate(templates):
        tokens = sorted({rank[word] for word in template.words})
        threshold = 1 if template.verbatim else Fraction(str(containment))
        phrase = template.words if template.verbatim else None
        rows.append(
            struct(
                lit(index).alias("template"),
                lit(template.label).alias("label"),
                lit(phrase).cast("array<string>").alias("phrase"),
                lit(tokens).cast("array<bigint>").alias("wanted"),
                lit(math.ceil(threshold * len(tokens))).alias("needed"),
            )
        )
    prefix = "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_before, token)"
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .selectExpr("*", prefix)
    )


def _verify_candidates(pairs: DataFrame, stride: int) -> DataFrame:
    """Return the matching pairs with their ``score`` and word offsets in the text (``starts``).

    To avoid double counting, a phrase only counts if it starts in the first half of the block.
    """
    block_start = col("block").cast("bigint") * stride
    occurrences = F.filter(
        sequence(lit(0), lit(stride - 1)),
        lambda i: F.slice(split("words", " "), i + 1, size("phrase")) == col("phrase"),
    )
    offsets = when(col("phrase").isNull(), array(lit(0))).otherwise(occurrences)
    return (
        pairs.withColumn("shared", size(array_intersect("held", "wanted")))
        .filter("shared >= needed")
        .withColumn("score", col("shared") / size("wanted"))
        .withColumn(
            "starts", explode(array(transform(offsets, lambda i: block_start + i)))
        )
        .filter(size("starts") > 0)
    )
