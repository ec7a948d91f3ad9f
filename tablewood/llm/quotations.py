"""Reconstruct conversation threads from quoted text, using only DataFrame operations.

Mail and forum archives often lose their reply headers, but a reply still includes the quoted text,
prefixed with one ``>`` per quote level. Quotes are matched to their source by passage. Each
sentence is a passage, because sentences survive re-wrapping and match partial quotes. The full
text of each level is also a passage, since it can be unique even when none of its sentences is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewood.functions.arrays import let
from tablewood.operators.grouping import deduplicate_by_key, with_group_aggregates
from tablewood.operators.ranking import with_row_index
from tablewood.workspace import materialize_to_parquet

_QUOTE_MARKS = "> \t"
# Attribution line that mail clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?iu)^(?=.{0,200}$).*\b(wrote|writes|said|schrieb|a écrit|escribió)[^:]*:\s*$"
)
_SENTENCE_END_PATTERN = r"[.!?]\s|\n\n"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# Types of evidence for a match, from weakest to strongest.
_SHORT_PASSAGE, _EARLIEST_WRITER, _SAME_CONTEXT, _SOLE_WRITER = range(4)


def thread_messages(messages: DataFrame, min_characters: int = 12) -> DataFrame:
    """Link each message to the parent it quotes, and order each conversation by reply depth.

    ``messages`` has ``message_id``, ``sent_at`` (any orderable type), ``author`` and ``text``.
    A passage's source is an earlier message that contains it unquoted. Multiple sources are
    disambiguated by context: the source must also quote what the reply quotes at a deeper level.
    The earliest source is used only when context cannot distinguish them.

    High-confidence matches rank first: those whose passage, context or (passage, context) pair has
    a unique source. Next, the shallowest quote level wins; deeper levels are a fallback when the
    direct parent is missing from the archive. Within a level, a sentence with a unique source
    outranks a context match, which outranks any other match. Remaining ties are broken by fewest
    candidate sources (so boilerplate is not decisive), then most quoted text, then latest source.

    A passage with fewer than ``min_characters`` letters and digits may match by chance. It is only
    matched by context or, with the weakest evidence and never high confidence, to a unique source.

    Returns one row per message with the four input columns (``text`` stripped of quotes and
    attribution lines), ``parent_id``, the ``quote_level`` of the match, ``conversation_id`` (the
    root message's id), ``depth`` and ``position``. Positions are 0-based and ordered by depth,
    time and id.

    A message with no matching quote starts a new conversation. Null text is treated as empty, a
    null ``sent_at`` sorts first, and equal times are ordered by id. Long texts are not truncated.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum row.
    Other columns are ignored. Empty input produces empty output.
    """
    selected = messages.select(
        "message_id", "sent_at", "author", F.col("text").cast("string")
    )
    messages = deduplicate_by_key(selected, "message_id")
    parents = materialize_to_parquet(
        _find_parents(_extract_passages(messages), min_characters), "quoted-parents"
    )
    unquoted_text = let(_parse_lines(F.col("text")), _strip_quoted_lines).alias("text")

    thread_members = messages.join(
        _resolve_ancestors(parents), "message_id", "left"
    ).select(
        "message_id",
        "sent_at",
        F.coalesce("ancestor", "message_id").alias("conversation_id"),
        F.zeroifnull("depth").alias("depth"),
    )
    order = [F.asc("depth"), F.asc("sent_at"), F.asc("message_id")]
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    return (
        with_row_index(
            thread_members,
            "position",
            ["conversation_id"],
            order,
            min_slices=parallelism,
        )
        .join(parents, "message_id", "left")
        .join(messages.select("message_id", "author", unquoted_text), "message_id")
        .select(
            *(
                "conversation_id",
                "position",
                "depth",
                "message_id",
                "parent_id",
                "quote_level",
            ),
            *("sent_at", "author", "text"),
        )
    )


def build_transcripts(threaded: DataFrame, page_turns: int = 256) -> DataFrame:
    """Convert :func:`thread_messages` output to chat ``messages`` with role and content.

    Conversations longer than ``page_turns`` messages are split across rows, numbered by
    ``page``, to bound the row size.
    """
    turn = F.struct(
        "position", F.col("author").alias("role"), F.col("text").alias("content")
    )
    page = F.floor(F.col("position") / page_turns).alias("page")
    turns = F.transform(
        F.sort_array(F.collect_list(turn)), lambda x: x.dropFields("position")
    )
    return threaded.groupBy("conversation_id", page).agg(turns.alias("messages"))


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and unprefixed ``text``, dropping attributions."""

    def parse_line(line: Column) -> Column:
        stripped = F.ltrim(line, F.lit(_QUOTE_MARKS))
        prefix = F.left(line, F.octet_length(line) - F.octet_length(stripped))
        level = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
        text = F.when(prefix.contains(">"), stripped).otherwise(line)
        return F.struct(level.alias("level"), text.alias("text"))

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            is_blank = (next_line.level == line.level) & (F.trim(next_line.text) == "")
            quote = F.when(is_blank, F.get(lines, index + 2)).otherwise(next_line)
            precedes_quote = F.coalesce(quote.level > line.level, F.lit(False))
            return ~(precedes_quote & line.text.rlike(_ATTRIBUTION_PATTERN))

        return F.filter(lines, is_content)

    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    return let(F.transform(lines, parse_line), drop_attributions)


def _strip_quoted_lines(lines: Column) -> Column:
    unquoted = F.array_join(
        F.filter(lines, lambda line: line.level == 0).getField("text"), "\n"
    )
    return F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit(" \t\n"))


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the hash and length of each message's sentences and full text, per quote ``level``."""

    def group_by_level(lines: Column) -> Column:
        def extract_level(level: Column) -> Column:
            # Blank out lines from other levels, which terminates the preceding sentence.
            texts = F.transform(
                lines, lambda x: F.when(x.level == level, x.text).otherwise("")
            )
            return F.struct(
                level.alias("level"), F.array_join(texts, "\n").alias("text")
            )

        return F.transform(F.array_distinct(lines.getField("level")), extract_level)

    def strip_non_alphanumeric(sentence: Column) -> Column:
        # Remove spaces with a cheap replace first, so the regex does not match once per word.
        return F.regexp_replace(F.replace(sentence, F.lit(" ")), _NON_WORD_PATTERN, "")

    def append_full_text(sentences: Column) -> Column:
        # The leading space distinguishes a full text from an identical sentence in a longer text.
        return F.array_append(
            sentences, F.concat(F.lit(" "), F.array_join(sentences, ""))
        )

    texts = let(_parse_lines(F.col("text")), group_by_level)
    levels = messages.select("message_id", "sent_at", F.inline(texts))
    sentences = F.split(F.lower("text"), _SENTENCE_END_PATTERN)
    normalised = let(F.transform(sentences, strip_non_alphanumeric), append_full_text)
    passages = levels.withColumn(
        "text", F.explode(F.array_distinct(normalised))
    ).select(
        "message_id",
        "sent_at",
        "level",
        F.unhex(F.md5("text")).alias("passage"),
        F.length(F.ltrim("text")).alias("length"),
        F.col("text").startswith(" ").alias("is_whole"),
    )
    return materialize_to_parquet(
        passages.filter(F.col("length") > 0), "quoted-passages"
    )


def _find_parents(passages: DataFrame, min_characters: int) -> DataFrame:
    """Return ``parent_id`` and ``quote_level`` for each message that quotes an earlier one."""
    bundles = _group_cooccurring_passages(passages)
    is_unique = F.col("writers") == 1
    is_long = F.col("longest") >= min_characters
    # One message's full text may be part of another's, so context can override a full-text match.
    has_unique_sentence = is_unique & (F.col("longest_sentence") >= min_characters)
    evidence = F.when(~is_long, _SHORT_PASSAGE).when(has_unique_sentence, _SOLE_WRITER)
    quotes = bundles.filter(_quotes_earlier_message()).withColumns(
        {
            "is_sure": is_unique & is_long,
            "evidence": evidence.otherwise(_EARLIEST_WRITER),
        }
    )
    min_unique_level = F.min(F.when(has_unique_sentence, F.col("level")))
    ambiguous = quotes.withColumn(
        "sure_level", min_unique_level.over(Window.partitionBy("message_id"))
    )
    ambiguous = ambiguous.filter(
        F.isnull("sure_level") | (F.col("level") < F.col("sure_level"))
    )
    context_matches = _link_by_quote_context(ambiguous, bundles).withColumn(
        "evidence", F.lit(_SAME_CONTEXT)
    )
    candidates = (
        context_matches.unionByName(
            quotes.filter(is_unique | is_long).select(context_matches.columns)
        )
        .groupBy("message_id", "level", "original", "is_sure", "evidence")
        .agg((-F.min("writers")).alias("rarity"), F.sum("quoted").alias("quoted"))
    )
    negated_level = (-F.col("level")).alias("height")
    best = F.max(
        F.struct("is_sure", negated_level, "evidence", "rarity", "quoted", "original")
    )
    return candidates.groupBy("message_id").agg(
        best["original"]["message_id"].alias("parent_id"),
        (-best["height"]).alias("quote_level"),
    )


def _with_author_stats(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add each ``key``'s unquoted count (``writers``) and earliest source (``original``)."""
    is_unquoted = F.col("level") == 0
    original = F.min(F.when(is_unquoted, F.struct("sent_at", "message_id")))
    return with_group_aggregates(
        df,
        key,
        "message_id",
        original=original,
        writers=F.count_if(is_unquoted),
        **aggregates,
    )


def _quotes_earlier_message() -> Column:
    return (F.col("level") > 0) & (
        F.col("original") < F.struct("sent_at", "message_id")
    )


def _group_cooccurring_passages(passages: DataFrame) -> DataFrame:
    """Aggregate passages to one row per message, level and ``bundle``.

    A bundle groups passages that occur in exactly the same messages and levels, and so provide the
    same evidence. This way a long copied text and a long quote nested in it join as a single pair
    instead of the cross product of their sentences.
    """
    occurrence_hash = F.bit_xor(F.xxhash64("message_id", "level"))
    bundles = (
        _with_author_stats(passages, "passage", bundle=occurrence_hash)
        .groupBy("message_id", "sent_at", "level", "bundle", "original", "writers")
        .agg(
            F.sum("length").alias("quoted"),
            F.max("length").alias("longest"),
            F.max(F.when(~F.col("is_whole"), F.col("length"))).alias(
                "longest_sentence"
            ),
        )
    )
    return materialize_to_parquet(bundles, "quoted-bundles")


def _link_by_quote_context(quotes: DataFrame, bundles: DataFrame) -> DataFrame:
    """Match ``quotes`` to sources that share the reply's nested quote at the same relative level."""
    columns = ("message_id", "sent_at", "level", "bundle", "quoted")
    quotes = materialize_to_parquet(quotes.select(*columns), "doubtful-quotes")
    sources = bundles.filter("level = 0").join(
        quotes.select("bundle").distinct(), "bundle", "semi"
    )
    context = F.struct("level", "bundle", "writers", "quoted").alias("context")
    distance = (F.col("context.level") - F.col("level")).alias("distance")
    pairs = (
        quotes.unionByName(sources.select(*columns))
        .join(bundles.filter("level > 0").select("message_id", context), "message_id")
        .filter(F.col("context.level") > F.col("level"))
        .withColumn(
            "pair", F.struct("bundle", F.col("context.bundle").alias("below"), distance)
        )
    )
    return (
        _with_author_stats(pairs, "pair")
        .filter(_quotes_earlier_message())
        .select(
            *("message_id", "level", "original", "writers"),
            (F.col("quoted") + F.col("context.quoted")).alias("quoted"),
            ((F.col("writers") == 1) | (F.col("context.writers") == 1)).alias(
                "is_sure"
            ),
        )
    )


def _resolve_ancestors(parents: DataFrame) -> DataFrame:
    """Find each reply's root ``ancestor`` and ``depth``, doubling the distance per iteration."""
    ancestors = parents.select(
        "message_id",
        F.col("parent_id").alias("ancestor"),
        F.lit(1).alias("depth"),
        F.lit(True).alias("is_open"),
    )
    while not ancestors.filter("is_open").isEmpty():
        ancestors = materialize_to_parquet(_jump_pointers(ancestors), "reply-ancestors")
    return ancestors.drop("is_open")


def _jump_pointers(ancestors: DataFrame) -> DataFrame:
    """Advance each unresolved row to its ancestor's ancestor, tolerating skewed ancestor keys."""
    unresolved = ancestors.filter("is_open").withColumn("about", F.col("ancestor"))
    lookup = ancestors.select(
        F.col("message_id").alias("about"),
        F.struct("ancestor", "depth", "is_open").alias("answer"),
    )
    combined = unresolved.unionByName(lookup, allowMissingColumns=True)
    enriched = with_group_aggregates(
        combined, "about", "message_id", above=F.max("answer")
    )
    updated = enriched.filter(F.isnotnull("message_id")).select(
        "message_id",
        F.coalesce("above.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
        F.coalesce("above.is_open", F.lit(False)).alias("is_open"),
    )
    return ancestors.filter(~F.col("is_open")).unionByName(updated)
