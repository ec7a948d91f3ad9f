"""A positional inverted index over a corpus, built and searched with DataFrame operations only."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.arrays import let
from tablewood.llm.corpus import deduplicate_by_doc_id
from tablewood.operators.joins import broadcast_if_small
from tablewood.sources.partitioned import open_file_per_partition
from tablewood.workspace import materialize_to_parquet

# A word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTING_SCHEMA = "term bigint, doc_id bigint, position int"
_CANDIDATE_BYTES = 64
# Term files per segment. This is fixed; the number of segments scales with the corpus.
_TERM_BUCKETS = 4
_POSTING_WRITE_OPTIONS = {
    # Each write task buffers at most one row group per bucket.
    "parquet.block.size": 4 * 2**20,
    # IDs repeat and positions increase, so both compress well with Parquet's delta encoding.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#doc_id": False,
    "parquet.enable.dictionary#position": False,
}


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z. Null input produces an empty array."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(WORD_PATTERN), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index whose ``postings`` hold each word's hashed ``term``, document and position.

    The index is partitioned by document. Each task writes its documents' postings as one segment,
    bucketed by term, so indexing needs no shuffle or sort and the posting list of a frequent term
    is distributed across all segments. A posting with a null term marks the end of each document;
    these markers are stored in a separate bucket.

    Rows with a null ``doc_id`` are dropped, and duplicate IDs are resolved by keeping the maximum
    text. Other columns are ignored.
    """

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index the full text of ``docs`` and write the postings to the new directory ``path``."""
        docs = deduplicate_by_doc_id(docs)
        with_end_marker = F.concat(tokenize_words(F.col("text")), F.array(F.lit(None)))
        words = docs.select(
            "doc_id", F.posexplode(with_end_marker).alias("position", "word")
        )
        term = F.when(F.isnotnull("word"), F.xxhash64("word")).alias("term")
        bucket = F.pmod("term", F.lit(_TERM_BUCKETS))
        postings = words.select(term, "doc_id", "position").withColumn("bucket", bucket)
        with open_file_per_partition(docs.sparkSession, _TERM_BUCKETS + 1):
            writer = postings.write.options(**_POSTING_WRITE_OPTIONS)
            writer.parquet(path, partitionBy="bucket", compression="zstd")
        return cls(docs, _read_postings(docs.sparkSession, path))

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Open the index that was built from ``docs``, to search it for further phrases."""
        return cls(deduplicate_by_doc_id(docs), _read_postings(docs.sparkSession, path))

    def word_counts(self) -> DataFrame:
        """Return each document's word count as ``n_words``."""
        end_markers = self.postings.filter(F.isnull("term"))
        return end_markers.select(
            "doc_id", F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0, probes: int = 2) -> DataFrame:
        """Find all occurrences of ``phrases``, a DataFrame of unique ``phrase_id`` and ``words``.

        A phrase matches at ``start`` if its first word is at that position and every other word is
        within ``slop`` positions of its exact-match position. The posting lists of the ``probes``
        rarest terms are shifted by their offsets and intersected. Candidates are then verified
        against the document's words, so the long posting lists of frequent terms are never
        shuffled and hash collisions cannot cause false positives.

        Returns ``doc_id``, ``phrase_id``, ``start`` and ``end`` (``start`` plus the phrase length),
        with zero-based word positions. Phrases with no words or a null ID never match.
        """
        if slop < 0 or probes < 1:
            raise ValueError("slop must not be negative, and probes must be at least 1")
        phrases = materialize_to_parquet(
            phrases.select("phrase_id", "words"), "phrases"
        )
        probe_terms = materialize_to_parquet(
            self._rarest_terms(phrases, probes), "rarest-terms"
        )
        candidates = materialize_to_parquet(
            self._intersect(probe_terms, slop, probes), "phrase-candidates"
        )
        return self._confirm(candidates, phrases, slop)

    def _rarest_terms(self, phrases: DataFrame, probes: int) -> DataFrame:
        """Return ``term_<n>`` and ``offset_<n>`` for each phrase, rarest term first.

        Phrases containing a term that is not in the index are dropped.
        """
        terms = phrases.select(
            "phrase_id", F.posexplode("words").alias("offset", "word")
        )
        terms = terms.withColumn("term", F.xxhash64("word"))
        frequencies = self._lists_of(terms.select("term")).groupBy("term").count()
        term_stats = F.struct(F.zeroifnull("count").alias("count"), "offset", "term")
        ranked = terms.join(frequencies, "term", "left").groupBy("phrase_id")
        ranked = ranked.agg(F.sort_array(F.collect_list(term_stats)).alias("terms"))
        length, probe_columns = F.size("terms"), {}
        for rank in range(probes):
            probe = F.col("terms")[F.least(F.lit(rank), length - 1)]
            probe_columns |= {
                f"term_{rank}": probe["term"],
                f"offset_{rank}": probe["offset"],
            }
        matchable_phrases = ranked.filter(F.col("terms")[0]["count"] > 0)
        return matchable_phrases.withColumns({"length": length, **probe_columns}).drop(
            "terms"
        )

    def _intersect(self, probe_terms: DataFrame, slop: int, probes: int) -> DataFrame:
        def expand_positions(postings: DataFrame) -> DataFrame:
            positions = F.sequence(F.col("position") - slop, F.col("position") + slop)
            return (
                postings.withColumn("position", F.explode(positions))
                if slop
                else postings
            )

        rarest_postings = self.postings.join(
            broadcast_if_small(probe_terms), F.col("term") == F.col("term_0")
        )
        candidates = expand_positions(rarest_postings).withColumn(
            "start", F.col("position") - F.col("offset_0")
        )
        candidates = candidates.filter(F.col("start") >= 0)
        for rank in range(1, probes):
            term = F.col(f"term_{rank}")
            offset = F.col(f"offset_{rank}")
            expected = candidates.withColumns(
                {"term": term, "position": F.col("start") + offset}
            )
            probe_postings = expand_positions(
                self._lists_of(probe_terms.select(term.alias("term")))
            )
            candidates = expected.join(
                probe_postings, ["doc_id", "position", "term"], "left_semi"
            )
        return candidates.select("doc_id", "phrase_id", "start", "length")

    def _confirm(
        self, candidates: DataFrame, phrases: DataFrame, slop: int
    ) -> DataFrame:
        candidate_spans = F.collect_set(F.struct("phrase_id", "start", "length")).alias(
            "wanted"
        )
        spans_by_doc = candidates.groupBy("doc_id").agg(candidate_spans)
        spans_by_doc = broadcast_if_small(
            spans_by_doc, candidates.count() * _CANDIDATE_BYTES
        )
        padded_words = F.concat(
            F.array_repeat(F.lit(""), slop), tokenize_words(F.col("text"))
        )

        def with_contexts(words: Column) -> Column:
            def with_context(span: Column) -> Column:
                return span.withField(
                    "context", F.slice(words, span.start + 1, span.length + 2 * slop)
                )

            return F.transform("wanted", with_context)

        def is_within_slop(word: Column, offset: Column) -> Column:
            max_distance = F.when(offset > 0, slop).otherwise(0)
            window = F.slice(
                "context", slop + offset - max_distance + 1, 2 * max_distance + 1
            )
            return F.array_contains(window, word)

        return (
            self.docs.join(spans_by_doc, "doc_id")
            .select("doc_id", F.inline(let(padded_words, with_contexts)))
            .join(broadcast_if_small(phrases), "phrase_id")
            .filter(F.array_min(F.transform("words", is_within_slop)))
            .select(
                "doc_id",
                "phrase_id",
                "start",
                (F.col("start") + F.col("length")).alias("end"),
            )
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return self.postings.join(
            broadcast_if_small(terms.distinct()), "term", "left_semi"
        )


def _read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_POSTING_SCHEMA).parquet(path).drop("bucket")
