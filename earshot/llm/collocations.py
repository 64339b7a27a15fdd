"""Per-language collocation mining: find phrases whose words occur together far more often than separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.chunks import MODULUS, chunk_dictionary, count_phrases
from earshot.operators.joins import join_lookup
from earshot.operators.ordering import top
from earshot.sources.scratch import written

MAX_SCORE = 1_000_000
BINS_PER_DOUBLING = 16


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    modulus: int = MODULUS,
) -> DataFrame:
    """Score every ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    Words are split on spaces and tabs, with A-Z lower-cased. Phrases never cross a line break or one of ``.,;:!?``.
    ``a`` is the phrase count, including overlaps, and ``n`` is the language's total word count. Splitting the phrase
    in two gives parts with counts ``l`` and ``r``, and the exact ``score`` floor(``MAX_SCORE`` * a * a / (l * r)). The
    lowest-scoring split is used, with ties going to the first. A phrase is excluded if it is nested in a longer one
    that reaches ``min_count`` and has at least ``nested_percent`` of its count. ``modulus`` only affects performance.

    A null language becomes 'und'. Null or empty texts have no words, and long texts are never truncated. Duplicate
    rows are counted each time, empty input returns no rows, and other columns are ignored.
    """
    (text_bytes,) = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    counts = written(
        count_phrases(
            chunk_dictionary(docs, max_words, modulus), text_bytes, max_words, min_count
        )
    )
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    scored = _score_phrases(_explode_subphrases(counts, max_words), nested_percent)
    return join_lookup(scored, totals, ["lang"], ["phrase"]).select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def get_top_collocations(collocations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` phrases per language with their ``rank``, by score, then count, then UTF-8 order.

    A score histogram gives a cutoff for each language, so phrases below the cutoff are never sorted.
    """
    binned = written(collocations).withColumn(
        "band", F.floor(BINS_PER_DOUBLING * F.log2(F.col("score") + 1))
    )
    count_above = "aggregate(filter(bands, other -> other.band > one.band), 0L, (total, other) -> total + other.count)"
    cutoffs = (
        binned.groupBy("lang", "band")
        .count()
        .groupBy("lang")
        .agg(F.collect_list(F.struct("band", "count")).alias("bands"))
        .selectExpr(
            "lang",
            f"array_min(filter(bands, one -> {count_above} < {count}).band) AS lowest",
        )
    )
    candidates = join_lookup(binned, written(cutoffs), ["lang"], ["phrase"]).filter(
        "band >= lowest"
    )
    ranked = top(
        candidates, count, [F.desc("score"), F.desc("a"), "phrase"], within=["lang"]
    )
    return ranked.select(
        "lang",
        F.col("position").cast("long").alias("rank"),
        *collocations.drop("lang").columns,
    )


def _explode_subphrases(counts: DataFrame, max_words: int) -> DataFrame:
    """Return one row per phrase and subphrase (``part``) needed for scoring, with the words ``before`` and ``after``.

    A subphrase is at least as frequent as its phrase, so it is always present in ``counts``.
    """
    spans = ", ".join(
        f"({offset}, {length})"
        for length in range(1, max_words)
        for offset in range(max_words - length + 1)
    )
    subphrases = (
        counts.selectExpr("lang", "count AS a", "split(phrase, ' ') AS words")
        .selectExpr(
            "*", "size(words) AS size", f"inline(array({spans})) AS (skip, length)"
        )
        .filter(
            "length < size AND skip + length <= size AND (length > 1 OR skip IN (0, size - 1))"
        )
        .selectExpr(
            "lang",
            "a",
            "array_join(slice(words, 1, skip), ' ') AS before",
            "array_join(slice(words, skip + 1, length), ' ') AS part",
            "array_join(slice(words, skip + length + 1, size), ' ') AS after",
        )
    )
    # The lookup grows with the corpus, and the join key is skewed: the most common words start or end many phrases.
    subphrase_counts = counts.selectExpr("lang", "phrase AS part", "count").filter(
        f"size(split(part, ' ')) < {max_words}"
    )
    return join_lookup(
        subphrases,
        subphrase_counts,
        ["lang", "part"],
        ["before", "after"],
        "inner",
        small=False,
    )


def _score_phrases(subphrases: DataFrame, nested_percent: int) -> DataFrame:
    """Return the lowest-scoring split of each phrase, excluding nested phrases.

    Each prefix or suffix emits its count, keyed by the full phrase. Each nested subphrase emits an exclusion marker
    (a null ``side``), keyed by itself.
    """
    split_records = subphrases.selectExpr(
        "lang",
        f"""inline(array(
                if(before = '' OR after = '', struct(
                    concat_ws(' ', nullif(before, ''), part, nullif(after, '')) AS phrase, a AS a,
                    struct(size(split(if(before = '', part, before), ' ')) AS cut, after = '' AS ends, count) AS side),
                    NULL),
                if(contains(part, ' ') AND 100 * a >= {nested_percent} * count,
                    struct(part AS phrase, count AS a, NULL AS side), NULL)))""",
    )
    split_counts = (
        split_records.filter("phrase IS NOT NULL")
        .groupBy("lang", "phrase", "a")
        .agg(
            F.sort_array(F.collect_list("side"))["count"].alias("sides"),
            F.bool_or(F.isnull("side")).alias("nested"),
        )
        .filter("NOT nested")
    )
    left = "sides[2 * cut - 2]"
    right = "sides[2 * cut - 1]"
    score = f"cast(a AS decimal(38)) * a * {MAX_SCORE} div (cast({left} AS decimal(38)) * {right})"
    scored_split = f"struct({score} AS score, cut, {left} AS l, {right} AS r)"
    min_split = f"array_min(transform(sequence(1, int(size(sides) div 2)), cut -> {scored_split})) AS weakest"
    return split_counts.selectExpr("lang", "phrase", "a", min_split).select(
        "lang", "phrase", "a", "weakest.*"
    )
