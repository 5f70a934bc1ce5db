"""Find licence notices by an exact set-containment join of text blocks with templates.

A word is a sequence of ASCII digits, case-insensitive ASCII letters and non-ASCII characters, so
line breaks, comment markers and punctuation are ignored. Tokens are word bigrams, so words
scattered across a page cannot match a notice. Blocks are sliding windows that start every `stride`
words and span two strides, so every notice fits entirely within at least one block.

A block matches a template if it contains a given fraction of the template's distinct tokens. With
both sets sorted by ascending corpus frequency, three filters prune nearly all comparisons without
losing any matches (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008):

- prefix: the rarest shared token must be in the prefix of both sets;
- length: the block must have enough catalogue tokens to reach the template's minimum overlap;
- position: both sets must have at least that many tokens from the rarest shared token onwards.

Everything runs on built-in SQL functions. Texts are read twice and never shuffled.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from limnoqc.functions.text import concat_distinct
from limnoqc.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES, Notice
from limnoqc.llm.tables import read_corpus_table
from limnoqc.workspace import materialize

# The catalogue is broadcast to every task, so cap its size.
MAX_CATALOGUE_TOKENS = 50_000

# Tokenize in chunks to keep memory use within a small multiple of the text size.
_CHUNK_CHARS = 50_000

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[0-9A-Za-z\x80-\x{10FFFF}]"
_NOTICE_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")


def _tokenize_notice(notice: Notice) -> list[str]:
    words = _NOTICE_WORD_PATTERN.findall(notice.text.encode().lower())
    return [b" ".join(pair).decode() for pair in pairwise(words)]


@dataclass(frozen=True)
class LicenseCatalogue:
    """The notices to search for. Add licence texts longer than a stride as separate sentences.

    Attributes:
        templates: Notices matched approximately, by token containment.
        phrases: Notices matched as exact word sequences.
        percent: The minimum percentage of a template's distinct tokens that a block must contain.
        stride: The number of words between block starts, and the maximum length of a notice.
    """

    templates: Sequence[Notice] = LICENSE_NOTICES
    phrases: Sequence[Notice] = LICENSE_NAMES
    percent: int = 80
    stride: int = 40

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the containment must be 1 to 100 percent, not {self.percent}"
            )
        sizes = [
            (entry, len(_tokenize_notice(entry)))
            for entry in (*self.templates, *self.phrases)
        ]
        for notice, num_tokens in sizes:
            if not 0 < num_tokens < self.stride:
                raise ValueError(
                    f"a notice needs 2 to {self.stride} words: {notice.text!r}"
                )
        if sum(num_tokens for _, num_tokens in sizes) > MAX_CATALOGUE_TOKENS:
            raise ValueError(
                f"a catalogue may have up to {MAX_CATALOGUE_TOKENS} tokens"
            )

    @property
    def vocabulary(self) -> set[str]:
        """The tokens of all templates and phrases."""
        return {
            token
            for notice in (*self.templates, *self.phrases)
            for token in _tokenize_notice(notice)
        }

    def needed(self, template: Notice) -> int:
        """Return the minimum number of distinct template tokens that a block must contain."""
        return -(-self.percent * len(set(_tokenize_notice(template))) // 100)


COMMON_LICENSES = LicenseCatalogue()


def _words(text: Column) -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(text, string.ascii_uppercase + _SEPARATORS, replacements)
    return F.array_remove(F.split(normalized, " "), "")


def _apply_to_words(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a text's words, bound as a lambda argument so they are computed only once."""
    return F.transform(F.array(_words(text)), func)[0]


def _match_tokens(words: Column, vocabulary: Collection[str]) -> Column:
    """Return the bigram starting at each word, or null where it is not in `vocabulary`."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def match_bigram(word: Column, index: Column) -> Column:
        token = F.concat(word, F.lit(" "), F.get(words, index + 1))
        return F.when(word.isin(first_words) & token.isin(sorted(vocabulary)), token)

    return F.transform(words, match_bigram)


def _pieces(text: str) -> Column:
    """Split a text at word boundaries into chunks that overlap by one word."""
    chunk_pattern = f".{{1,{_CHUNK_CHARS}}}{_LETTER}*{_GAP}*"
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=({chunk_pattern}{_LETTER}*)){chunk_pattern}"), 1
    )


def _split_into_chunks(text: Column, stride: int) -> Column:
    """Split a text every `stride` words. Each chunk also includes the first word of the next."""
    word_pattern = f"(?:{_LETTER}+{_GAP}*)"
    pattern = f"(?=({word_pattern}{{1,{stride + 1}}}+)){word_pattern}{{1,{stride}}}+"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


class LicenseScan:
    """Scan documents for the notices in a licence catalogue.

    Each row is scanned independently, even if its id is null or duplicated. Null text is treated as
    empty. Columns other than `doc_id` and `text` are ignored. Empty input produces empty output.
    """

    def __init__(
        self, documents: DataFrame, catalogue: LicenseCatalogue = COMMON_LICENSES
    ) -> None:
        # Prepend a space so that every text yields at least one chunk.
        padded_text = F.concat(F.lit(" "), F.coalesce("text", F.lit("")))
        self._documents = documents.select("doc_id", padded_text.alias("text"))
        self._catalogue = catalogue

    @cached_property
    def token_ranks(self) -> dict[str, int]:
        """Each catalogue token's rank by ascending corpus frequency, with ties sorted by token."""
        vocabulary = sorted(self._catalogue.vocabulary)
        matched_tokens = _apply_to_words(
            F.col("piece"), lambda words: _match_tokens(words, vocabulary)
        )
        chunks_df = self._documents.select(F.explode(_pieces("text")).alias("piece"))
        tokens_df = chunks_df.select(F.explode(matched_tokens).alias("token")).dropna()
        counts = dict(tokens_df.groupBy("token").count().collect())
        sorted_tokens = sorted(vocabulary, key=lambda token: counts.get(token, 0))
        return {token: rank for rank, token in enumerate(sorted_tokens)}

    def matching_blocks(self) -> DataFrame:
        """Return one row per matching (block, template) pair.

        The columns are `doc_id`, `start` (the block's 0-based word offset), `block` (its lowercased
        words), `template` (the index in the catalogue), `label` and `containment`.
        """
        columns = ("doc_id", "start", "block", "template", "label", "containment")
        return self._matches().select(*columns)

    def findings(self) -> DataFrame:
        """Return one row per document: `doc_id`, `n_words`, phrase matches, `labels` and `score`.

        `n_base` counts phrase matches, including overlapping ones. `first_word` and `last_word` are
        their minimum and maximum start offsets, or null, and `base_labels` lists their labels.
        `labels` also includes those of matching templates, and `score` is the highest template
        containment, or 0. If similar templates match the same passage, only the best counts; ties
        are all kept. Labels are deduplicated, sorted and comma-separated.
        """
        matches_df = self._phrase_places().unionByName(
            self._best_matches(), allowMissingColumns=True
        )
        is_phrase = F.isnotnull("place")
        summary_df = matches_df.groupBy("row").agg(
            F.count("place").alias("n_base"),
            F.min("place").alias("first_word"),
            F.max("place").alias("last_word"),
            concat_distinct(F.when(is_phrase, F.col("label")), ",").alias(
                "base_labels"
            ),
            concat_distinct("label", ",").alias("labels"),
            F.max("containment").alias("score"),
        )
        has_blocks = F.size("blocks") > 0
        candidates_df = (
            self._scanned.filter(has_blocks)
            .drop("blocks")
            .join(summary_df, "row", "left")
        )
        non_candidates_df = self._scanned.filter(~has_blocks).drop("blocks")
        result_df = candidates_df.unionByName(
            non_candidates_df, allowMissingColumns=True
        ).drop("row")
        return result_df.fillna(
            {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
        )

    def _ordered(self, notice: Notice) -> list[str]:
        return sorted(set(_tokenize_notice(notice)), key=self.token_ranks.get)

    def _prefix(self, template: Notice) -> list[str]:
        """Return a template's rarest tokens, one more than a matching block may be missing."""
        tokens = self._ordered(template)
        return tokens[: len(tokens) - self._catalogue.needed(template) + 1]

    @cached_property
    def _scanned(self) -> DataFrame:
        """Each document's word count and the blocks that contain a prefix token, materialized."""
        catalogue = self._catalogue
        stride = self._catalogue.stride
        prefix_tokens = {
            token for notice in catalogue.templates for token in self._prefix(notice)
        }
        prefix_tokens |= {self._ordered(notice)[0] for notice in catalogue.phrases}

        def has_prefix_token(words: Column) -> Column:
            return F.exists(_match_tokens(words, prefix_tokens), F.isnotnull)

        def summarize_chunk(words: Column) -> Column:
            return F.struct(
                F.size(words).alias("size"), has_prefix_token(words).alias("has_cue")
            )

        def get_stride_words(index: Column) -> Column:
            return F.slice(_words(F.get("runs", index)), 1, stride)

        def build_block(is_candidate: Column, index: Column) -> Column:
            words = F.concat_ws(
                " ", get_stride_words(index), get_stride_words(index + 1)
            )
            block_struct = F.struct(
                (index.cast("bigint") * stride).alias("start"), words.alias("block")
            )
            return F.when(is_candidate | F.get("cued", index + 1), block_struct)

        chunk_stats = F.transform(
            _pieces("text"), lambda chunk: _apply_to_words(chunk, summarize_chunk)
        )
        # Adjacent chunks overlap by one word, so avoid counting it twice.
        word_count = F.aggregate(
            "skimmed.size", F.lit(1), lambda acc, size: acc + size - 1
        )
        candidate_text = F.when(
            F.array_contains("skimmed.has_cue", True), F.col("text")
        ).otherwise("")
        scanned_df = (
            self._documents.withColumn("skimmed", chunk_stats)
            .withColumn("runs", _split_into_chunks(candidate_text, stride))
            .withColumn(
                "cued",
                F.transform(
                    "runs", lambda chunk: _apply_to_words(chunk, has_prefix_token)
                ),
            )
            .select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                word_count.cast("bigint").alias("n_words"),
                F.array_compact(F.transform("cued", build_block)).alias("blocks"),
            )
        )
        return materialize(scanned_df)

    @cached_property
    def _blocks(self) -> DataFrame:
        vocabulary = self._catalogue.vocabulary
        tokens = _apply_to_words(
            F.col("block"), lambda words: _match_tokens(words, vocabulary)
        )
        blocks_df = self._scanned.select("row", "doc_id", F.inline("blocks"))
        return blocks_df.withColumn("tokens", tokens)

    def _phrase_places(self) -> DataFrame:
        phrases = [
            (notice.label, _tokenize_notice(notice))
            for notice in self._catalogue.phrases
        ]
        phrases = self._broadcast("label string, phrase array<string>", phrases)
        first_stride = F.slice("tokens", 1, self._catalogue.stride)
        positions_df = self._blocks.select(
            "*", F.posexplode(first_stride).alias("at", "token")
        )
        matches_phrase = F.slice("tokens", F.col("at") + 1, F.size("phrase")) == F.col(
            "phrase"
        )
        matches_df = positions_df.join(
            phrases, (F.col("token") == F.get("phrase", 0)) & matches_phrase
        )
        return matches_df.select(
            "row", "label", (F.col("start") + F.col("at")).alias("place")
        )

    def _prefix_index(self) -> DataFrame:
        """Index templates by prefix token. `left` counts the tokens from that position onwards."""
        entries = []
        for template_id, template in enumerate(self._catalogue.templates):
            tokens = self._ordered(template)
            min_overlap = self._catalogue.needed(template)
            for position, token in enumerate(self._prefix(template)):
                entries.append(
                    (
                        token,
                        len(tokens) - position,
                        template_id,
                        template.label,
                        tokens,
                        min_overlap,
                    )
                )
        schema_ddl = (
            "token string, left int, template int, label string, wanted array<string>"
        )
        return self._broadcast(f"{schema_ddl}, needed int", entries)

    def _matches(self) -> DataFrame:
        # Tokens outside the catalogue can never match, so exclude them from a block's token set.
        ranked_tokens = F.split(F.lit(",".join(self.token_ranks)), ",")
        blocks_df = self._blocks.withColumn(
            "held", F.array_intersect(ranked_tokens, "tokens")
        )
        num_tokens = F.size("held")
        min_overlap = F.col("needed")
        global_min_overlap = min(
            map(self._catalogue.needed, self._catalogue.templates), default=1
        )
        prefix = F.slice(
            "held", 1, F.greatest(num_tokens - global_min_overlap + 1, F.lit(0))
        )
        length_filter = num_tokens >= min_overlap
        position_filter = (
            F.least(num_tokens - F.col("at"), F.col("left")) >= min_overlap
        )
        # A pair can join on several tokens, so deduplicate by keeping only the rarest shared one.
        is_match = (F.size("shared") >= min_overlap) & (
            F.get("shared", 0) == F.col("token")
        )
        return (
            blocks_df.select("*", F.posexplode(prefix).alias("at", "token"))
            .join(self._prefix_index(), "token")
            .filter(length_filter & position_filter)
            .withColumn("shared", F.array_intersect("wanted", "held"))
            .filter(is_match)
            .withColumn("containment", F.size("shared") / F.size("wanted"))
        )

    def _best_matches(self) -> DataFrame:
        """Drop matches whose shared tokens are covered by a better match in an overlapping block."""

        def ranking_key(match: Column) -> Column:
            return F.struct(F.size(match.shared), match.containment)

        def is_non_dominated(match: Column) -> Column:
            def dominates(other: Column) -> Column:
                is_superset = F.size(F.array_except(match.shared, other.shared)) == 0
                return is_superset & (ranking_key(other) > ranking_key(match))

            return ~F.exists("rivals", dominates)

        # The collected list is bounded: a block has at most one match per template.
        block_matches = F.collect_list(
            F.struct("label", "shared", "containment")
        ).alias("matches")
        stride = self._catalogue.stride
        overlap_window = (
            Window.partitionBy("row").orderBy("start").rangeBetween(-stride, stride)
        )
        nearby_matches = F.flatten(F.collect_list("matches").over(overlap_window))
        blocks_df = (
            self._matches()
            .groupBy("row", "start")
            .agg(block_matches)
            .withColumn("rivals", nearby_matches)
        )
        return blocks_df.select(
            "row", F.inline(F.filter("matches", is_non_dominated))
        ).drop("shared")

    def _broadcast(self, schema_ddl: str, rows: list[tuple]) -> DataFrame:
        """Broadcast catalogue rows, built from a literal so that no Python worker is needed."""
        schema = StructType.fromDDL(schema_ddl)
        records_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
        literal = F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
        return F.broadcast(
            self._documents.sparkSession.range(0, 1, 1, 1).select(literal)
        )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, by name or by notice text."""
    return LicenseScan(read_corpus_table(spark, data_dir, "documents")).findings()
