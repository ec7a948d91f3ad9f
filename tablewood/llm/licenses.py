"""Detect license texts and notices in documents using only column expressions, with no shuffle.

Texts are tokenized into lowercase words and compared by the Dice coefficient of their word bigram
sets. Since a notice is a small part of its document, matching operates on *passages*: runs of text
anywhere in the document that are dense in template bigrams. A passage can contain several licenses
or unrelated surrounding words, so *windows* within it are compared as well.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.arrays import array_sum, let
from tablewood.llm.corpus import select_id_and_text
from tablewood.llm.license_templates import TEMPLATES
from tablewood.sources.tables import create_small_table

MAX_TEMPLATE_CHARACTERS = 4_000_000

_CATALOG_TYPE = "array<struct<license: string, bigrams: array<string>, size: int>>"
_MATCHES_TYPE = "array<struct<license: string, dice: double>>"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"[.!?]\s|\n\s*\n"
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    max_gap: int = 8,
) -> DataFrame:
    """Match passages from each full text against ``templates``, given as (license, text) pairs.

    A passage ends when more than ``max_gap`` consecutive bigrams match no template. Passages are
    extracted from the full text, to find long licenses, and from each sentence, to separate
    adjacent notices. Each passage is compared in full and, if it is longer than the template,
    in all windows of up to ``(2 - threshold) / threshold`` times the template's length.
    Templates are skipped only if they share too few bigrams to reach ``threshold``. Each part of a
    passage keeps only its best match, so similar licenses are not also reported; ties go to the
    larger template, then to the first license by name.
    Templates are embedded in the query plan and limited to ``MAX_TEMPLATE_CHARACTERS`` in total.

    Returns, for each row, ``doc_id``, the sorted distinct ``licenses``, the ``best_license`` and
    its ``dice`` score (null if nothing matches), and all distinct ``matches``, best first.

    Null and empty texts match nothing. Rows are scanned independently, so duplicates and null ids
    are preserved, and empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or max_gap < 0:
        raise ValueError(
            "threshold must be in (0, 1], and max_gap must not be negative"
        )
    catalog, vocabulary = _compile_templates(docs.sparkSession, templates)

    def match_passages(passages: Column) -> Column:
        return F.flatten(
            F.transform(
                passages, lambda x: _match_licenses(x, catalog, vocabulary, threshold)
            )
        )

    def add_sentence_passages(passages: Column) -> Column:
        sentences = F.array_distinct(F.split("text", _SENTENCE_END_PATTERN))
        sentence_passages = F.flatten(
            F.transform(sentences, lambda x: _extract_passages(x, vocabulary, max_gap))
        )
        return F.when(F.size(passages) > 0, F.concat(passages, sentence_passages))

    passages = let(
        _extract_passages(F.col("text"), vocabulary, max_gap), add_sentence_passages
    )
    ranked = F.sort_array(F.array_distinct(match_passages(passages)))
    matches = F.transform(ranked, lambda x: F.struct(x.license, -x.cost)).cast(
        _MATCHES_TYPE
    )
    # A generator keeps the optimizer from repeating the scan for each column derived from it.
    matches_generator = F.explode(
        F.array(F.coalesce(matches, F.array().cast(_MATCHES_TYPE)))
    )
    best_match = F.get("matches", 0)
    return (
        select_id_and_text(docs)
        .select("doc_id", matches_generator.alias("matches"))
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
            best_match.license.alias("best_license"),
            best_match.dice.alias("dice"),
            "matches",
        )
    )


def _extract_bigrams(text: Column) -> Column:
    """Return word bigrams in order, normalizing case, punctuation and the spelling "licence"."""

    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
        )

    normalized_text = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return let(
        F.regexp_extract_all(normalized_text, F.lit(_WORD_PATTERN), 0), build_bigrams
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[Column, list[str]]:
    """Return a constant catalog of template bigrams and set sizes, plus the bigram vocabulary."""
    templates = [(name, text) for name, text in templates if name and text]
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates may hold at most {MAX_TEMPLATE_CHARACTERS} characters"
        )
    bigrams = _extract_bigrams(F.col("text"))
    distinct_count = F.size(F.array_distinct(bigrams))
    entry = F.struct("license", bigrams.alias("bigrams"), distinct_count.alias("size"))
    entries = create_small_table(spark, templates, "license string, text string")
    entries = entries.agg(F.collect_list(entry).alias("entries"))
    all_bigrams = F.array_distinct(F.flatten("entries.bigrams"))
    catalog_json, vocabulary = entries.select(F.to_json("entries"), all_bigrams).first()
    return F.from_json(F.lit(catalog_json), _CATALOG_TYPE), vocabulary


def _extract_passages(text: Column, vocabulary: Sequence[str], max_gap: int) -> Column:
    """Return the ordered bigrams of each run of text that is dense in ``vocabulary`` bigrams."""

    def find_passages(bigrams: Column) -> Column:
        def split_at_gaps(hits: Column) -> Column:
            def is_boundary(hit: Column, neighbor_index: Column) -> Column:
                return F.coalesce(
                    F.abs(hit - F.get(hits, neighbor_index)) > max_gap + 1, F.lit(True)
                )

            def slice_passage(first: Column, last: Column) -> Column:
                return F.slice(bigrams, first + 1, last - first + 1)

            starts = F.filter(hits, lambda hit, i: is_boundary(hit, i - 1))
            ends = F.filter(hits, lambda hit, i: is_boundary(hit, i + 1))
            return F.zip_with(starts, ends, slice_passage)

        hit_positions = F.transform(
            bigrams, lambda bigram, i: F.when(bigram.isin(vocabulary), i)
        )
        return let(F.array_compact(hit_positions), split_at_gaps)

    return let(_extract_bigrams(text), find_passages)


def _match_licenses(
    passage: Column, catalog: Column, vocabulary: Sequence[str], threshold: float
) -> Column:
    """Return the ``cost`` (negated Dice coefficient) and ``license`` of each match in a passage."""

    def find_candidate_templates(hits: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            min_shared = _min_shared_bigrams(template, threshold)
            num_shared = F.size(F.array_intersect(template.bigrams, hits))
            return (F.size(hits) >= min_shared) & (num_shared >= min_shared)

        return F.filter(catalog, is_candidate)

    candidates = let(
        F.array_distinct(F.filter(passage, lambda x: x.isin(vocabulary))),
        find_candidate_templates,
    )
    windows = F.flatten(
        F.transform(candidates, lambda x: _score_windows(passage, x, threshold))
    )
    return F.transform(
        let(F.sort_array(windows), _suppress_overlapping_windows),
        lambda x: F.struct(x.cost.alias("cost"), x.license.alias("license")),
    )


def _min_shared_bigrams(template: Column, threshold: float) -> Column:
    """Return the minimum number of shared bigrams needed to reach ``threshold``.

    Sharing ``s`` of a template's ``m`` bigrams gives a Dice score of at most ``2 s / (s + m)``.
    """
    return template.size * (threshold / (2 - threshold) - 2 * _ROUNDING_TOLERANCE)


def _score_windows(passage: Column, template: Column, threshold: float) -> Column:
    """Score the passage and its windows, keeping those that reach ``threshold``.

    The returned structs sort best first. Bigram sets ignore order, so the end of one license and
    the start of the next can resemble a third. Windows that appear to span two licenses are
    flagged with ``is_patchwork`` and rank below all others.
    """
    min_shared = _min_shared_bigrams(template, threshold)
    max_length = (
        F.size(template.bigrams) * ((2 - threshold) / threshold + _ROUNDING_TOLERANCE)
    ).cast("int")

    def score_span(first: Column, last: Column, spans_licenses: Column) -> Column:
        def compute_dice(window: Column) -> Column:
            num_shared = F.size(F.array_intersect(window, template.bigrams))
            return 2 * num_shared / (F.size(window) + template.size)

        cost = -let(
            F.array_distinct(F.slice(passage, first + 1, last - first + 1)),
            compute_dice,
        )
        return F.struct(
            spans_licenses.alias("is_patchwork"),
            cost.alias("cost"),
            (-template.size).alias("brevity"),
            template.license.alias("license"),
            (last - first + 1).alias("length"),
            first.alias("first"),
        )

    def score_window(window: Column) -> Column:
        start_offset = F.array_position(template.bigrams, passage[window.first]) - 1
        end_offset = (
            F.array_position(F.reverse(template.bigrams), passage[window.last]) - 1
        )
        return score_span(
            window.first,
            window.last,
            F.size(template.bigrams) - start_offset - end_offset < min_shared,
        )

    full_window = F.array(
        score_span(F.lit(0), F.size(passage) - 1, F.size(passage) > max_length)
    )
    subwindows = F.transform(
        _find_candidate_windows(passage, template, min_shared, max_length), score_window
    )
    is_longer = F.size(passage) > F.size(template.bigrams)
    windows = F.when(is_longer, F.concat(full_window, subwindows)).otherwise(
        full_window
    )
    return F.filter(windows, lambda x: -x.cost >= threshold - _ROUNDING_TOLERANCE)


def _find_candidate_windows(
    passage: Column, template: Column, min_hits: Column, max_length: Column
) -> Column:
    """Return the ``first`` and ``last`` index of windows with at least ``min_hits`` template hits.

    Adding a hit never lowers a score, so windows only need to start and end at the boundaries of
    runs of hits, or at the template's first and last bigrams, which separates back-to-back copies.
    """

    def build_windows(hits: Column) -> Column:
        def find_boundaries(step: int, bigram: Column) -> Column:
            def is_boundary(hit: Column, index: Column) -> Column:
                return ~F.get(hits, index + step).eqNullSafe(hit + step) | (
                    passage[hit] == bigram
                )

            return F.transform(hits, lambda hit, i: F.when(is_boundary(hit, i), i))

        def pair_boundaries(ends: Column) -> Column:
            def find_windows_from(start: Column) -> Column:
                def is_valid_end(end: Column) -> Column:
                    return (end - start + 1 >= min_hits) & (
                        hits[end] - hits[start] < max_length
                    )

                def to_window(end: Column) -> Column:
                    return F.struct(hits[start].alias("first"), hits[end].alias("last"))

                return F.transform(
                    F.filter(F.slice(ends, start + 1, max_length), is_valid_end),
                    to_window,
                )

            return F.flatten(
                F.transform(
                    F.array_compact(find_boundaries(-1, template.bigrams[0])),
                    find_windows_from,
                )
            )

        return let(
            find_boundaries(1, F.element_at(template.bigrams, -1)), pair_boundaries
        )

    hit_positions = F.transform(
        passage, lambda x, i: F.when(F.array_contains(template.bigrams, x), i)
    )
    return let(F.array_compact(hit_positions), build_windows)


def _suppress_overlapping_windows(ranked: Column) -> Column:
    """Select windows in rank order, skipping any at least half covered by earlier selections."""

    def select_window(selected: Column, window: Column) -> Column:
        def compute_overlap(other: Column) -> Column:
            end = F.least(window.first + window.length, other.first + other.length)
            return F.greatest(end - F.greatest(window.first, other.first), F.lit(0))

        has_low_overlap = (
            2 * array_sum(F.transform(selected, compute_overlap)) < window.length
        )
        return F.when(has_low_overlap, F.concat(selected, F.array(window))).otherwise(
            selected
        )

    return F.aggregate(ranked, F.slice(ranked, 1, 0), select_window)
